"""Reader for extracts: folders with one Parquet file or folder, ``<name>.parquet``, per table.

Batch queries also accept ``database:<name>`` instead of a folder. They then read the dimension and
facts of an existing warehouse, and use its bronze tables as the feeds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources import schemas

TABLES = {
    "customer_feed": schemas.CUSTOMER_FEED_SCHEMA,
    "order_feed": schemas.ORDER_FEED_SCHEMA,
    "dim_customer_prior": schemas.CUSTOMER_VERSION_SCHEMA,
    "fct_orders_prior": (
        schemas.ORDER_SCHEMA
        | schemas.SURROGATE_KEY_SCHEMA
        | {"etl_inserted": "timestamp_ntz"}
        | schemas.RUN_TAG_SCHEMA
    ),
    "order_bucket": schemas.LINE_SCHEMA | schemas.RUN_TAG_SCHEMA,
    "quality_rules": {"rule_id": "bigint"} | schemas.RULE_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUEST_SCHEMA,
}

DATABASE_PREFIX = "database:"
WAREHOUSE_TABLES = {
    "customer_feed": "customer",
    "order_feed": "orders",
    "dim_customer_prior": "dim_customer",
    "fct_orders_prior": "fct_orders",
}


@dataclass(frozen=True)
class Extract:
    """Reads the tables in ``folder`` with their declared schemas.

    Attributes:
        batch_bytes: maximum bytes per streaming micro-batch; defaults to all available data.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if str(self.folder).startswith(DATABASE_PREFIX):
            database = self.folder.removeprefix(DATABASE_PREFIX)
            table = self.spark.table(f"`{database}`.{WAREHOUSE_TABLES.get(name, name)}")
            return schemas.conform_to_schema(table, TABLES[name])
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(schemas.to_ddl(TABLES[name]))
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        # Use a glob pattern so the path can match either a single file or a folder.
        return reader.parquet(self.path(f"{{{name}}}"))

    def feeds(self) -> dict[str, DataFrame]:
        """Return both feeds keyed by name, in the format a load expects."""
        return {"customer_feed": self.customer_feed, "order_feed": self.order_feed}

    @property
    def customer_feed(self) -> DataFrame:
        """New and changed customers, tagged with the run that ingested them."""
        return self.read("customer_feed")

    @property
    def order_feed(self) -> DataFrame:
        """Orders, tagged with the run that ingested them. An order may appear more than once."""
        return self.read("order_feed")

    @property
    def dimension(self) -> DataFrame:
        """Snapshot of the customer dimension before the first run in the feeds."""
        return self.read("dim_customer_prior")

    @property
    def facts(self) -> DataFrame:
        """Snapshot of the order fact table before the first run in the feeds."""
        return self.read("fct_orders_prior")

    @property
    def order_lines(self) -> DataFrame:
        """Raw lines of the order files uploaded by point-of-sale terminals."""
        return self.read("order_bucket")
