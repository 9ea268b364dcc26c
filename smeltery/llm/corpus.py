"""Corpus tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.steps import written
from smeltery.operators.skew import fits_broadcast, ensure_parallelism
from smeltery.sketches.membership import build_bloom_filter, probe_bloom_filter

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MAX_FILTER_WORDS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, fill null texts with empty strings and ensure parallelism."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return ensure_parallelism(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    )


def filter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ``texts`` whose ``doc_id`` is in the materialized table ``ids``."""
    candidates, _ = _split_candidates(texts, ids)
    return candidates.join(ids, "doc_id", "left_semi")


def exclude_by_ids(docs: DataFrame, excluded: DataFrame, doc_id: Column) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or does not appear in ``excluded``."""
    ids = written(excluded.select("doc_id"))
    candidates, unmatched = _split_candidates(
        docs.select(doc_id.alias("doc_id"), F.struct("*").alias("row")), ids
    )
    return candidates.join(ids, "doc_id", "left_anti").union(unmatched).select("row.*")


def _split_candidates(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``ids`` and rows that definitely do not.

    When ``ids`` is too large to broadcast, a bounded-size Bloom filter keeps most texts out of the
    join's shuffle.
    """
    if fits_broadcast(ids):
        return df, df.limit(0)
    bloom = written(build_bloom_filter(ids, "doc_id", _MAX_FILTER_WORDS))
    probed = probe_bloom_filter(df, "doc_id", F.broadcast(bloom), "may_match")
    return probed.filter("may_match").drop("may_match"), probed.filter(
        "!may_match"
    ).drop("may_match")
