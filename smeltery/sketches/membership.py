"""A blocked Bloom filter stored as a table, so it can scale with the data.

All bits for a value are set in a single 64-bit word. Building the filter is an aggregation and
probing it is a join on the word index, so it never has to fit on one machine.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.bloom import bit_mask, might_contain, word_index, required_words
from smeltery.sources.extract import Extract
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse

LOADED_ORDER_IDS = TableSpec(
    "loaded_order_ids", {"word": "bigint", "bits": "bigint", "num_words": "bigint"}
)


def build_bloom_filter(
    df: DataFrame, column: str, max_words: float = math.inf
) -> DataFrame:
    """Build a Bloom filter of a column's non-null values, sized by cardinality up to ``max_words``."""
    values = df.select(column).filter(F.col(column).isNotNull())
    (cardinality,) = values.agg(F.approx_count_distinct(column)).first()
    num_words = min(required_words(cardinality), max_words)
    return (
        values.groupBy(word_index(column, num_words).alias("word"))
        .agg(F.bit_or(bit_mask(column)).alias("bits"))
        .withColumn("num_words", F.lit(num_words))
        .sortWithinPartitions("word")
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: false if the value is definitely not in the filter, true if it may be.

    To avoid join skew, pass distinct values, which hash evenly across words, or a broadcast filter.
    """
    first_row = bloom_filter.first()
    words = bloom_filter.selectExpr("word AS _word", "bits AS _bits")
    indexed = df.withColumn(
        "_word", word_index(column, first_row.num_words if first_row else 1)
    )
    is_candidate = might_contain("_bits", column).alias(flag_column)
    return indexed.join(words, "_word", "left").select(*df.columns, is_candidate)


def approx_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incoming order id may already be loaded and therefore needs a merge."""
    extract = Extract(spark, data_dir)
    table = Warehouse.temporary(spark).table(LOADED_ORDER_IDS)
    table.replace(build_bloom_filter(extract.facts, "order_id"))
    incoming_ids = (
        extract.order_feed.select("order_id").filter("order_id IS NOT NULL").distinct()
    )
    return probe_bloom_filter(incoming_ids, "order_id", table.read(), "maybe_loaded")
