"""Roll back a run so that all tables read as if it had never been loaded.

A merge overwrites and closes SCD2 versions, and later runs accept or drop rows based on its result,
so it cannot be reverted row by row. Instead, the later runs are replayed from bronze in a staging
warehouse, starting from the dimension snapshot that preceded the run. Nothing is published until
the whole replay has passed the quality gates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import with_join_hint
from smeltery.plans.dimension import warehouse_with_dimension
from smeltery.plans.layered import LayeredLoad
from smeltery.plans.loads import REPORTING
from smeltery.quality.gate import raise_first_failure
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import SURROGATE_KEY_SCHEMA, VALIDITY_SCHEMA
from smeltery.storage.tables import (
    VersionLineage,
    UnpartitionedTable,
    retry_on_conflict,
)
from smeltery.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS, Warehouse


class LostHistoryError(RuntimeError):
    """The dimension snapshot from before a run cannot be restored by reverting loads alone."""


def rollback_run(warehouse: Warehouse, load: LayeredLoad, run_tag: str) -> list[str]:
    """Remove a run from every table of ``load`` and return the later runs that were reprocessed.

    Bronze is cleared last, so an interrupted rollback can be retried. Rolling back a missing run is
    a no-op. Catch-ups treat a rolled-back run as complete; reload its tag to restore it.

    Raises:
        LostHistoryError: if the dimension's earlier versions have expired, or the rollback would
            revert changes that another job has made to it since. Nothing is changed.
        QualityGateError: if a later run fails its gate without this run. Nothing is changed.
    """
    bronze_tables = [warehouse.table(spec) for spec in load.bronze.tables]
    if not any(run_tag in table.partitions() for table in bronze_tables):
        return []
    reprocessed_runs = retry_on_conflict(
        partial(_rebuild_without_run, warehouse, load, run_tag)
    )
    for table in bronze_tables:
        table.replace(table.read().limit(0), [run_tag])
    return reprocessed_runs


def _rebuild_without_run(
    warehouse: Warehouse, load: LayeredLoad, run_tag: str
) -> list[str]:
    dimension = warehouse.table(DIM_CUSTOMER)
    current_versions = dimension.versions()
    lineage = _get_version_lineage(dimension, current_versions[None])
    affected_indices = [
        i for i, entry in enumerate(lineage) if run_tag in entry.run_tags
    ]
    if not affected_indices:
        is_rolled_back = any(entry.withdrawn == run_tag for entry in lineage)
        if is_rolled_back or run_tag not in load.silver.runs(warehouse):
            return []
    if not affected_indices or not dimension.keeps(
        base := lineage[affected_indices[0]].base
    ):
        raise LostHistoryError(
            f"the dimension from before run {run_tag} cannot be restored"
        )

    merged_runs = [
        tag for entry in lineage[affected_indices[0] :] for tag in entry.run_tags
    ]
    remaining_runs = [tag for tag in merged_runs if tag != run_tag]
    later_runs = sorted(set(remaining_runs[merged_runs.index(run_tag) :]))
    staging = Warehouse.temporary(warehouse.spark)
    staging.table(DIM_CUSTOMER).replace(dimension.read_versions({None: base}))
    raise_first_failure(load.refine(staging, remaining_runs, landed_in=warehouse))

    with dimension.draft() as draft:
        draft.build_on(current_versions)
        draft.write(staging.table(DIM_CUSTOMER).read())
        draft.record_origin(VersionLineage(base, remaining_runs, withdrawn=run_tag))
        for spec in (*load.silver.tables, *load.gold.tables):
            if spec.partition_by:
                replayed_df = (
                    staging.table(spec).read().filter(F.col("run_tag").isin(later_runs))
                )
                warehouse.table(spec).replace(replayed_df, [run_tag, *later_runs])
        draft.publish()
    staging.drop()
    return later_runs


def _get_version_lineage(
    dimension: UnpartitionedTable, version: int
) -> list[VersionLineage]:
    """Return a version's lineage, oldest first, stopping at a version that no load produced."""
    lineage = []
    while entry := dimension.origin(version):
        lineage.insert(0, entry)
        version = entry.base
    return lineage


def etl_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run, roll back the third-to-last, and return the resulting dimension.

    ``was_current`` is each version's ``is_current`` flag just before the rollback, and
    ``fact_rows`` is its fact count afterwards.
    """
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    loaded_runs = REPORTING.catch_up(warehouse, extract.feeds()).loaded
    dimension = warehouse.table(DIM_CUSTOMER)
    snapshot = dimension.read_versions(dimension.versions())
    for run_tag in loaded_runs[-3:-2]:
        rollback_run(warehouse, REPORTING, run_tag)

    fact_counts = (
        warehouse.table(FCT_ORDERS).read().groupBy(*SURROGATE_KEY_SCHEMA).count()
    )
    prior_flags = with_join_hint(
        snapshot.selectExpr(*SURROGATE_KEY_SCHEMA, "is_current AS was_current"),
        snapshot.count(),
    )
    return (
        dimension.read()
        .select(*SURROGATE_KEY_SCHEMA, "id", "state_id", *VALIDITY_SCHEMA)
        .join(prior_flags, *SURROGATE_KEY_SCHEMA, "left")
        .join(
            fact_counts.withColumnRenamed("count", "fact_rows"),
            *SURROGATE_KEY_SCHEMA,
            "left",
        )
        .fillna({"fact_rows": 0})
    )
