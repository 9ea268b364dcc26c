"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve their input columns, regardless of name. Every stage processes the full text,
passes through nulls in other columns, and returns empty output for empty input. Duplicate rows are
kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.corpus import read_table
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.minhash import drop_near_duplicates
from smeltery.llm.packing import pack_pieces
from smeltery.llm.quality_rules import drop_low_quality
from smeltery.llm.queries import SEQUENCE_TOKENS, TOKENIZER
from smeltery.llm.steps import written
from smeltery.llm.tokens import tokenize_documents, resolve_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or fail a quality rule. Values at a threshold pass."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents, and drop documents with no remaining lines.

    Null and blank texts are unchanged, each row counts as one document, and ``n_chars`` is
    recomputed.
    """
    cleaned = drop_repeated_lines(docs, min_documents=10)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity.

    Rows with a null id or a null or empty text are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Empty documents are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a training sequence.

    A null or empty text yields a single EOS token. Chunks of equal length are ordered by their ids.
    """
    chunks = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
