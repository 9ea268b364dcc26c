"""The suppression list of erased customers, used to redact their names from later loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse

NAME_COLUMNS = ("first_name", "last_name")
ERASED_CUSTOMERS = TableSpec("erased_customers", {"id": "bigint"}, keys=("id",))


def add_to_suppression_list(warehouse: Warehouse, customers: DataFrame) -> None:
    """Add each ``id`` to the suppression list, skipping the write if all are already listed."""

    def append_new_ids(existing_ids: DataFrame) -> DataFrame | None:
        new_ids = customers.select("id").subtract(existing_ids)
        return None if new_ids.isEmpty() else existing_ids.union(new_ids)

    warehouse.table(ERASED_CUSTOMERS).update(append_new_ids)


def redact_suppressed_names(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Null out suppressed customers' names. A no-op if ``df`` lacks the id or name columns."""
    if {"id", *NAME_COLUMNS} <= {
        *df.columns
    } and ERASED_CUSTOMERS.name in warehouse.folder.names():
        suppression_table = warehouse.table(ERASED_CUSTOMERS)
        return redact_names(
            df, suppression_table.read_versions(suppression_table.versions())
        )
    return df


def redact_names(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Null out the names in ``df`` for ``customers``, which must be unique by ``id``."""
    erased_flags = customers.select("id", F.lit(True).alias("_is_erased"))
    redacted_columns = {
        name: F.when(F.col("_is_erased").isNull(), F.col(name)) for name in NAME_COLUMNS
    }
    return (
        lookup_join(df, erased_flags, ["id"])
        .withColumns(redacted_columns)
        .select(*df.columns)
    )
