"""Synthetic customers and orders for demos, load tests and staging warehouses.

Values are derived from a hash of the seed and row number, so the output is deterministic
regardless of executor count or retries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.sources.extract import Extract

# Item names used in generated orders.
ITEM_NAMES = ("chair", "car", "toy")
FIRST_NAMES = "Ada Ben Cleo Dev Elif Finn Gita Hugo Ines Jun Kofi Lena Mateo Noor Omar Pia".split()
LAST_NAMES = (
    "Abara Berg Chen Diaz Evans Fox Gupta Haas Ito Jones Khan Lund Moreau Novak".split()
)
# Postal abbreviations of the 50 US states.
STATE_CODES = (
    "AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()


def generate_feeds(
    spark: SparkSession,
    now: datetime,
    customers: int = 1_000,
    orders: int = 10_000,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Generate one run's feeds: customers 0 to ``customers - 1`` and orders, timestamped ``now``."""
    timestamp = F.lit(now.isoformat()).cast("timestamp_ntz")
    row_seed = F.concat_ws("/", F.lit(seed), F.lit(now.isoformat()), "id")
    return {
        "customer_feed": spark.range(customers).withColumns(
            {
                **_generate_person_columns(row_seed),
                "datetime_created": timestamp,
                "datetime_updated": timestamp,
            }
        ),
        "order_feed": spark.range(orders).select(
            _seeded_uuid(row_seed, "order").alias("order_id"),
            _seeded_int(row_seed, "buyer", customers).alias("customer_id"),
            _seeded_uuid(row_seed, "item").alias("item_id"),
            _seeded_choice(row_seed, "kind", ITEM_NAMES).alias("item_name"),
            timestamp.alias("delivered_on"),
            timestamp.alias("datetime_order_placed"),
        ),
    }


def staging_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the customer feed with a synthetic name and state for each id.

    This gives a staging warehouse the real volume, timing and skew without exposing real names.
    """
    return Extract(spark, data_dir).customer_feed.withColumns(
        _generate_person_columns(F.col("id").cast("string"))
    )


def staging_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask order ids and products in the order feed, preserving id equality and null ids."""
    return Extract(spark, data_dir).order_feed.withColumns(
        {
            "order_id": _seeded_uuid(F.col("order_id"), "order"),
            "item_id": _seeded_uuid(F.col("item_id"), "item"),
            "item_name": _seeded_choice(F.col("item_id"), "kind", ITEM_NAMES),
        }
    )


def _generate_person_columns(seed: Column) -> dict[str, Column]:
    return {
        "first_name": _seeded_choice(seed, "first", FIRST_NAMES),
        "last_name": _seeded_choice(seed, "last", LAST_NAMES),
        "state_id": _seeded_choice(seed, "state", STATE_CODES),
    }


def _seeded_hash(seed: Column, salt: str) -> Column:
    return F.md5(F.concat(F.lit(f"{salt}/"), seed))


def _seeded_int(seed: Column, salt: str, upper_bound: int) -> Column:
    return (
        F.conv(F.substring(_seeded_hash(seed, salt), 1, 15), 16, 10).cast("bigint")
        % upper_bound
    )


def _seeded_choice(seed: Column, salt: str, values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), _seeded_int(seed, salt, len(values)).cast("int"))


def _seeded_uuid(seed: Column, salt: str) -> Column:
    """Format the seeded hash as a version 4 UUID."""
    return F.regexp_replace(
        _seeded_hash(seed, salt),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-4$3-8$4-$5",
    )
