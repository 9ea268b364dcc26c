"""Queries that run the operators with production settings on the full tables of a corpus directory.

Queries that can be expressed in SQL have a DuckDB reference implementation in
``sql/<function name>.sql``. It favours clarity over scalability, and the tests check the query's
results against it.
"""

import logging
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.corpus import read_table
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import dedup_lines
from smeltery.llm.lm_scoring import score_documents
from smeltery.llm.minhash import near_duplicates
from smeltery.llm.packing import pack_pieces
from smeltery.llm.pii import replace_pii
from smeltery.llm.quality_rules import evaluate_quality
from smeltery.llm.tokens import tokenize_documents, resolve_tokenizer_path
from smeltery.llm.url_filters import (
    ALLOW,
    BLOCK,
    LOW_VALUE_RULES,
    classify_urls,
    site_rule,
)
from smeltery.queries import Query

log = logging.getLogger(__name__)

SURROGATE_SECRET_SETTING = "spark.smeltery.surrogateSecret"
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SITE_RULES = (
    site_rule(ALLOW, "org/"),
    site_rule(BLOCK, "example.org/es/"),
    site_rule(BLOCK, "example.org/en/1"),
    site_rule(ALLOW, "com/fr/"),
    site_rule(BLOCK, "com/de/"),
)


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query in this module, or None if it has none."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and verdict. ``base_failed`` flags short or repetitive text."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    base_rules = F.array(F.lit("n_words"), F.lit("repeat_word_ratio"))
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, shingle_words=3, similarity=0.85)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in 10 or more documents, and hash the remaining text."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"), min_documents=10)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to its ``category``."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + LOW_VALUE_RULES
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return classified_df.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("category"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality and non-toxic; lower is better."""
    target_df = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return score_documents(read_table(spark, data_dir, "documents"), target_df)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates keyed by the session's surrogate secret."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, "")
    if not secret:
        log.warning(
            "%s is not set, so anyone can recompute surrogates",
            SURROGATE_SECRET_SETTING,
        )
    pseudonymised_df = replace_pii(read_table(spark, data_dir, "documents"), secret)
    return pseudonymised_df.withColumn("n_entities", F.size("entities").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their locations and the most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
