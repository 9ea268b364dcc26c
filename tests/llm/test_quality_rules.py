import pytest

from smeltery.llm.quality_rules import (
    COUNTS,
    Threshold,
    evaluate_quality,
    drop_low_quality,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_sentence,
    with_clashing_columns,
)
from tests.support import to_multiset, get_executed_plan


def lines(template: str) -> str:
    return "\n".join(template.format(generate_sentence(n, 20)) for n in range(4))


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts, each deliberately corrupted to fail one rule.
    texts_by_rule = {
        "n_words": generate_sentence(1, 49),
        "mean_word_length": generate_sentence(1) + " " + "x" * 900,
        "symbol_ratio": generate_sentence(1) + " <#*$%&|>#",
        "stop_word_ratio": " ".join(f"word{n}" for n in range(60)),
        "repeat_word_ratio": f"{generate_sentence(1, 40)} {generate_sentence(1, 40)}",
        "dup_line_ratio": "\nmenu\n".join(generate_sentence(n, 60) for n in range(2))
        + "\nmenu" * 4,
        "bullet_line_ratio": lines("- {}"),
        "ellipsis_line_ratio": lines("{}... "),
    }
    results = collect_by_doc_id(
        evaluate_quality(
            documents(spark, [*texts_by_rule.values(), generate_sentence(1, 50)])
        )
    )
    assert [results[doc_id].failed_rules for doc_id in sorted(results)] == [
        *([rule] for rule in texts_by_rule),
        [],
    ]
    assert [doc_id for doc_id, row in results.items() if row.kept] == [
        len(texts_by_rule)
    ]


def test_counts_match_hand_computed_values(spark):
    row = evaluate_quality(
        documents(spark, ["The é b #c\n\nx\nThe é b\nx\n x"])
    ).first()
    assert [row[name] for name in COUNTS] == [10, 15, 1, 2, 6, 5, 1, 0, 0]


def test_null_and_empty_texts_have_no_counts_and_fail(spark):
    rows = evaluate_quality(
        documents(spark, [(None, None), (1, ""), (1, ""), (2, " \n")])
    ).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 1, 2]
    assert not any(row.kept or any(row[name] for name in COUNTS) for row in rows)


def test_long_text_is_not_truncated(spark):
    text = " ".join(f"w{n}" for n in range(200_000)) + " w0 w1 w2 w3"
    row = evaluate_quality(documents(spark, [text])).first()
    assert (row.n_words, row.n_repeat_words) == (200_004, 8)


def test_custom_threshold_bounds_are_inclusive(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", "a b c d"])
    assert sorted(
        collect_by_doc_id(drop_low_quality(docs_df, [Threshold("n_words", 2, 3)]))
    ) == [1, 2]
    assert drop_low_quality(docs_df, []).count() == 4
    with pytest.raises(ValueError):
        Threshold("beauty")


def test_extra_columns_are_preserved_and_do_not_affect_results(spark):
    docs_df = with_clashing_columns(
        documents(spark, [generate_sentence(1), "short", None])
    )
    assert to_multiset(drop_low_quality(docs_df)) == to_multiset(
        docs_df.filter("doc_id = 0")
    )
    assert to_multiset(evaluate_quality(docs_df), "kept") == {(True,): 1, (False,): 2}


def test_filter_plan_has_no_python_udf_or_shuffle(spark, test_data):
    plan = get_executed_plan(
        drop_low_quality(spark.read.parquet(f"{test_data}/sf0.001/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
