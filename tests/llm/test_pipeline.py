import corpus_pipeline
from smeltery.llm.corpus import read_table
from smeltery.llm.steps import written
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    generate_sentence,
    with_clashing_columns,
    write_corpus,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_sentence("leak", 20)
    boilerplate = generate_sentence("passage", 60)
    low_quality = list(enumerate(EDGE_CASE_TEXTS, start=100))
    only_boilerplate = [(20, boilerplate)]
    duplicates = [
        (31, generate_sentence(30, 200)),
        (32, replace_random_words(generate_sentence(30, 200), 1, 2)),
    ]
    contaminated = [(40, f"{generate_sentence(40)} {benchmark_text}")]
    valid = [
        *((n, f"{generate_sentence(n)}\n{boilerplate}") for n in range(10)),
        (30, generate_sentence(30, 200)),
        (50, generate_sentence(50, 3000)),
        *[(60, generate_sentence(60))] * 2,
        (None, generate_sentence(70)),
    ]
    rows = [*low_quality, *only_boilerplate, *duplicates, *contaminated, *valid]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text), (None, None)]
    )

    docs_df = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, [low_quality, only_boilerplate, duplicates, contaminated], strict=True
    ):
        filtered_df = written(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            collect_by_doc_id(docs_df).keys() - collect_by_doc_id(filtered_df).keys()
            == dict(removed).keys()
        )
        docs_df = filtered_df
    assert docs_df.count() == len(valid)
    assert collect_by_doc_id(docs_df)[0][:5] == (
        0,
        generate_sentence(0),
        None,
        None,
        len(generate_sentence(0)),
    )

    pieces = pack(spark, docs_df, corpus_dir).collect()
    assert sum(piece.piece == 0 for piece in pieces) == len(valid) < len(pieces)
    assert all(
        len(p.ids) == 4 * p.length and p.offset + p.length <= 2048 for p in pieces
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
