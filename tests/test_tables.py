"""Tests for table publishing, snapshot isolation and concurrent writes."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smeltery.audits.corrections import diff_rows
from smeltery.operators.merge import AmbiguousMergeError
from smeltery.plans.publishing import Dataset, publish
from smeltery.plans.upkeep import archive_partitions, compact
from smeltery.session import run_concurrently
from smeltery.sources.schemas import SALES_SCHEMA
from smeltery.storage.folders import VersionedFolder
from smeltery.storage.scratch import materialized
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import SALES_MART, Warehouse
from tests.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    settings,
    written_plans,
)

COLUMNS = {"key": "bigint", "value": "string", "run_tag": "string"}
BY_RUN = TableSpec("by_run", COLUMNS, partition_by="run_tag")
BY_KEY = TableSpec("by_key", COLUMNS, keys=("key",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, COLUMNS, values)


def test_partition_overwrite_preserves_other_partitions(warehouse, rows):
    table = warehouse.table(BY_RUN)
    table.replace(rows((1, "a", "r1"), (2, "b", "r2")))
    table.replace(rows((3, "c", "r2"), (3, "c", "r2")))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a", "r1"), (3, "c", "r2"), (3, "c", "r2")]
    )
    assert table.versions() == {"r1": 1, "r2": 2}
    assert [Path(folder).parts[-2:] for folder in table.superseded()] == [
        ("run_tag=r2", "v000001")
    ]


def test_empty_batch_clears_partition_until_next_write(warehouse, rows):
    table = warehouse.table(BY_RUN)
    table.replace(rows((1, "a", "r1"), (2, "b", "r2")))
    publish(warehouse, Dataset(BY_RUN, rows(), "r1"))
    table.drop()
    table = warehouse.reopened().table(BY_RUN)
    assert to_multiset(table.read()) == to_multiset(
        [(2, "b", "r2")]
    ) and table.partitions() == ["r2"]
    table.replace(rows((5, "e", "r1")))
    assert to_multiset(table.read()) == to_multiset([(5, "e", "r1"), (2, "b", "r2")])


def test_partition_values_round_trip(warehouse, rows):
    run_tags = ["2024-01-01", "007", "a b/c=d%20", "it's", "ü:*?[x]{y}", "back\\slash"]
    input_rows = [(1, "a", tag) for tag in run_tags]
    table = warehouse.table(BY_RUN)
    assert (
        to_multiset(table.replace(rows(*input_rows)))
        == to_multiset(table.read())
        == to_multiset(input_rows)
    )
    assert table.partitions() == sorted(run_tags)


def test_null_partition_value_is_rejected(warehouse, rows):
    with pytest.raises(ValueError, match="run_tag"):
        warehouse.table(BY_RUN).replace(rows((1, "a", None), (1, "a", "r1")))
    assert warehouse.table(BY_RUN).read().isEmpty()


@pytest.mark.parametrize("spec", [BY_RUN, BY_KEY], ids=lambda spec: spec.name)
def test_readers_are_isolated_from_uncommitted_and_failed_writes(warehouse, rows, spec):
    table = warehouse.table(spec)
    snapshot_df = table.replace(rows((1, "old", "r1")))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, "x", "r1"))
            .repartition(2)
            .withColumn("key", F.raise_error("value"))
        )
    with table.draft() as draft:
        draft.write(rows((1, "new", "r1")))
        assert to_multiset(table.read()) == to_multiset([(1, "old", "r1")])
        draft.publish()
    assert to_multiset(table.read()) == to_multiset([(1, "new", "r1")])
    assert to_multiset(snapshot_df) == to_multiset([(1, "old", "r1")])
    assert not [name for name in table.folder.names() if name.startswith("_draft")]


def test_publish_skips_already_published_dataset(warehouse, rows):
    published = publish(warehouse, Dataset(BY_RUN, rows((1, "a", "ignored")), "r1"))
    assert publish(warehouse, published) is published
    assert warehouse.table(BY_RUN).versions() == {"r1": 1}


def test_merge_updates_matched_and_inserts_unmatched_rows(
    warehouse, rows, at_any_scale
):
    table = warehouse.table(BY_KEY)
    unchanged_rows = [(2, "b", "r1"), (2, "b", "r1"), (None, "c", "r1")]
    inserted_rows = [
        (3, "d", "r2"),
        (3, "e", "r2"),
        (None, "f", "r2"),
        (None, "f", "r2"),
    ]
    table.replace(rows(*[(1, "a", "r1")] * 30, *unchanged_rows))
    table.merge(rows((1, None, "r2"), *inserted_rows).withColumn("extra", F.lit(0)))
    assert to_multiset(table.read()) == to_multiset(
        [(1, None, "r2")] * 30 + unchanged_rows + inserted_rows
    )


def test_ambiguous_merge_is_rejected(warehouse, rows):
    table = warehouse.table(BY_KEY)
    table.replace(rows((1, "a", "r1")))
    with pytest.raises(AmbiguousMergeError, match="2 source rows"):
        table.merge(rows((1, "b", "r2"), (1, "b", "r2")))
    assert to_multiset(table.read()) == to_multiset([(1, "a", "r1")])


def test_update_retries_on_write_conflict(warehouse, rows):
    table = warehouse.table(BY_KEY)
    concurrent_writer = warehouse.reopened().table(BY_KEY)
    pending_writes = [rows((2, "rival", "r2"))]

    def append_row(current_df):
        if pending_writes:
            concurrent_writer.upsert(pending_writes.pop())
        return current_df.union(rows((1, "mine", "r1")))

    table.update(append_row)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "mine", "r1"), (2, "rival", "r2")]
    )


@pytest.mark.parametrize("rival_comes", ["before the renames", "between the renames"])
def test_conflict_retry_updates_each_partition_once(
    warehouse, rows, monkeypatch, rival_comes
):
    table = warehouse.table(BY_RUN)
    concurrent_writer = warehouse.reopened().table(BY_RUN)
    table.replace(rows((1, "a", "r1"), (10, "b", "r2")))
    pending_writes = [rows((20, "rival", "r2"))]
    original_promote = VersionedFolder.promote

    def inject_conflict(phase: str):
        if pending_writes and phase == rival_comes:
            concurrent_writer.replace(pending_writes.pop())

    def promote_then_inject_conflict(*args):
        version = original_promote(*args)
        inject_conflict("between the renames")
        return version

    def increment_keys(current_df):
        inject_conflict("before the renames")
        return current_df.withColumn("key", F.col("key") + 1)

    monkeypatch.setattr(VersionedFolder, "promote", promote_then_inject_conflict)
    published_df = table.update(increment_keys)
    assert (
        to_multiset(published_df)
        == to_multiset(table.read())
        == to_multiset([(2, "a", "r1"), (21, "rival", "r2")])
    )


def test_large_table_merge_shuffles_on_key_three_times(spark, warehouse, rows):
    table = warehouse.table(BY_KEY)
    table.replace(rows((1, "a", "r1"), (2, "b", "r1")))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, no_broadcast_conf), written_plans(spark) as plans:
        table.merge(rows((2, "c", "r2"), (3, "d", "r2")))
    assert "".join(plans).count("Exchange hashpartitioning(key") == 3
    assert "FullOuter" in plans[-1]


def test_compaction_preserves_rows_and_keeps_old_files_for_retention_period(
    warehouse, rows
):
    table = warehouse.table(BY_RUN)
    input_rows = [*[(1, "the same", "r1")] * 400, (2, None, "r2")]
    snapshot_df = table.replace(rows(*input_rows).repartition(8))
    file_count, total_bytes = table.file_sizes()["r1"]
    assert compact(table, timedelta(hours=1), target_bytes=total_bytes // 2 + 1) == [
        "r1"
    ]
    assert (file_count, table.file_sizes()["r1"][0], table.stored_files("r1")) == (
        8,
        2,
        10,
    )
    assert (
        to_multiset(snapshot_df) == to_multiset(table.read()) == to_multiset(input_rows)
    )
    assert compact(table, timedelta(0)) == ["r1"] and compact(table, timedelta(0)) == []
    assert [table.stored_files(run) for run in ("r1", "r2")] == [1, 1]
    assert to_multiset(table.read()) == to_multiset(input_rows)


def test_externally_written_versions_are_listed_but_never_deleted(warehouse, rows):
    external_version = warehouse.folder / BY_KEY.name / "v000001"
    rows((1, "a", "r1")).write.parquet(external_version.uri)
    table = warehouse.table(BY_KEY)
    for value in "bc":
        table.upsert(rows((1, value, "r2")))
    table.expire(timedelta(0))
    assert table.superseded() == warehouse.superseded() == [external_version.uri]
    assert to_multiset(table.read()) == to_multiset([(1, "c", "r2")])


def test_concurrent_upserts_have_no_lost_updates(spark, warehouse, rows):
    table = warehouse.table(BY_KEY)
    input_rows = [(key, "a", "r1") for key in range(5)]
    run_concurrently(spark, *(partial(table.upsert, rows(row)) for row in input_rows))
    assert to_multiset(table.read()) == to_multiset(input_rows)


def test_diff_rows_reports_inserts_updates_and_deletes(rows):
    before_df = rows((1, "a", "r1"), (2, None, "r1"), (3, None, "r1"))
    after_df = rows((2, "b", "r2"), (3, None, "r1"), (4, None, "r2"))
    assert to_multiset(diff_rows(before_df, after_df, ["key"])) == to_multiset(
        [
            ("deleted", None, 1, "a", "r1"),
            ("updated", "value,run_tag", 2, "b", "r2"),
            ("inserted", None, 4, None, "r2"),
        ]
    )


def test_partition_stays_live_until_archive_write_succeeds(
    warehouse, rows, monkeypatch
):
    live = warehouse.table(BY_RUN)
    archive = warehouse.table(BY_RUN.named("archive"))
    input_rows = [(1, "a", "r1"), (2, "b", "r2"), (3, "c", "r3")]
    live.replace(rows(*input_rows))

    def raise_disk_full(*args):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive, "replace", raise_disk_full)
        archive_partitions(live, archive, keep=1)
    assert to_multiset(live.read()) == to_multiset(input_rows)
    assert archive_partitions(live, archive, keep=1) == ["r1", "r2"]
    assert archive_partitions(live, archive, keep=1) == []
    assert (to_multiset(archive.read()), to_multiset(live.read())) == (
        to_multiset(input_rows[:2]),
        to_multiset(input_rows[2:]),
    )


def test_view_selects_max_run_tag_and_prunes_other_partitions(spark, warehouse):
    warehouse.create()
    assert warehouse.read_view().isEmpty()
    for run_tag, num_orders, expected_orders in [
        ("r2", 2, 2),
        ("r1", 1, 2),
        ("r3", 3, 3),
    ]:
        sales_df = create_df(spark, SALES_SCHEMA, [(None, "NY", num_orders)])
        publish(warehouse, Dataset(SALES_MART, sales_df, run_tag))
        assert to_multiset(warehouse.read_view()) == to_multiset(
            [("NY", None, expected_orders)]
        )
    assert "PartitionFilters: [isnotnull(run_tag" in get_executed_plan(
        warehouse.read_view()
    )


def test_teardown_is_idempotent_and_preserves_data(spark, warehouse):
    warehouse.create()
    publish(
        warehouse,
        Dataset(SALES_MART, create_df(spark, SALES_SCHEMA, [(None, "NY", 1)]), "r1"),
    )
    warehouse.drop()
    warehouse.drop()
    assert not spark.catalog.databaseExists(warehouse.database)
    assert not spark.catalog.databaseExists(warehouse.bi_database)
    assert to_multiset(warehouse.create().read_view()) == to_multiset([("NY", None, 1)])


def test_warehouse_supports_relative_storage_path(spark, rows, tmp_path):
    table = Warehouse(spark, os.path.relpath(tmp_path), "relative").table(BY_RUN)
    table.replace(rows((1, "a", "r1")))
    assert to_multiset(table.read()) == to_multiset([(1, "a", "r1")])
    assert (tmp_path / "by_run" / "run_tag=r1").is_dir()


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark, spark.range(3)) as materialized_df:
        files = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert files and not any(file.exists() for file in files)
