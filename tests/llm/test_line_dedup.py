import pyarrow.parquet as pq
import pytest

from smeltery.llm.line_dedup import LineIndex, dedup_lines, drop_repeated_lines
from tests.llm.support import collect_by_doc_id, documents, with_clashing_columns
from tests.support import to_multiset, get_executed_plan


def test_removes_lines_from_all_documents_at_document_frequency_threshold(spark):
    rows = [
        (1, "Menu\none\n\nmenu"),
        (2, " MENU\r\ntwice\ntwice\ntwice"),
        (None, "menu\n "),
        (None, "no id either"),
        (3, "twice\n"),
        (4, None),
        (5, ""),
        *[(6, "a repeated row")] * 3,
    ]
    cleaned = dedup_lines(
        with_clashing_columns(documents(spark, rows)), min_documents=3
    )
    assert to_multiset(cleaned) == {
        (1, "one\n", 4, 2): 1,
        (2, "twice\ntwice\ntwice", 4, 1): 1,
        (None, " ", 2, 1): 1,
        (None, "no id either", 1, 0): 1,
        (3, "twice\n", 2, 0): 1,
        (4, "", 1, 0): 1,
        (5, "", 1, 0): 1,
        (6, "", 1, 1): 3,
    }
    plan = get_executed_plan(cleaned)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_documents(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    docs = with_clashing_columns(
        documents(spark, [f"{long_text}\nad", "ad\n", None, " "])
    )
    cleaned = drop_repeated_lines(docs, min_documents=2, batches=1)
    assert cleaned.columns == docs.columns
    assert {doc_id: row.text for doc_id, row in collect_by_doc_id(cleaned).items()} == {
        0: long_text,
        2: None,
        3: " ",
    }


def test_writes_batches_as_sorted_runs_and_compacts_by_level(spark, tmp_path):
    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), min_documents=2, fanout=2, buckets=2)

    batches = [
        ["header\na"] * 2,
        ["header\nslow"],
        ["header\nb"],
        ["c\nd\ne"],
        ["slow\nheader"],
    ]
    run_levels = []
    for batch_id, texts in enumerate(batches):
        open_index().add(documents(spark, texts), batch_id)
        run_levels.append([run.level for run in open_index().runs()])
    assert run_levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert len(open_index().superseded()) == 6

    oldest_run_dir, newest_run_dir = (
        tmp_path / run.name for run in open_index().runs()
    )
    assert (
        pq.read_table(newest_run_dir).num_rows == 1
    ), "known boilerplate is not stored again"
    for part_file in oldest_run_dir.glob("part-*"):
        hashes = pq.read_table(part_file)["high"].to_pylist()
        assert hashes == sorted(hashes)

    open_index().add(documents(spark, ["b"]), 2)
    assert (
        open_index().clean(documents(spark, ["header\nslow\nb\nnew"])).first().text
        == "b\nnew"
    )
    with pytest.raises(ValueError, match="batch 5"):
        open_index().add(documents(spark, ["gap"]), 6)


def test_empty_index_removes_no_lines(spark, tmp_path):
    assert (
        LineIndex(spark, str(tmp_path)).clean(documents(spark, ["a\nb"])).first().text
        == "a\nb"
    )
