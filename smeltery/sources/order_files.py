"""Read and parse the raw JSON Lines order files uploaded by point-of-sale terminals."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.json_objects import object_fields
from smeltery.sources.schemas import ORDER_SCHEMA

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_JSON_FORMATS = {
    "string": ("string", ""),
    "bigint": ("number", r"\A-?\d+\z"),
    "timestamp_ntz": ("string", _TIMESTAMP_PATTERN),
}


def stream_text_lines(spark: SparkSession, bucket: str) -> DataFrame:
    """Stream lines from text files as they arrive under ``<bucket>/<run_tag>/``.

    Large files are split across tasks, so ``line_no`` is unknown and always null.
    """
    path = F.col("_metadata.file_path")
    return spark.readStream.text(f"{bucket}/*").select(
        path.alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line_text"),
        F.element_at(F.split(path, "/"), -2).alias("run_tag"),
    )


def is_blank(column: str) -> Column:
    """Return true if the value is empty or contains only spaces."""
    return F.trim(column) == ""


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed order fields and add a ``verdict``: good, bad or blank.

    A good line is a single JSON object in which each order field is missing, null or of its
    declared type. Values are not coerced: ``"7"`` is an invalid customer id and February 30 is an
    invalid timestamp. Unknown fields are ignored. Order fields are populated only for good lines,
    and ``line_text`` is retained only for bad lines.
    """
    # Using a generator (explode) ensures the JSON is parsed once, even if later filters reference it.
    parsed = lines.withColumn(
        "_json", F.explode(F.array(object_fields(lines.line_text, ORDER_SCHEMA)))
    )
    typed_fields = {
        name: _cast_json_field(F.col("_json")[name], data_type)
        for name, data_type in ORDER_SCHEMA.items()
    }
    field_checks = (
        _is_json_null(F.col("_json")[name]) | F.col(name).isNotNull()
        for name in ORDER_SCHEMA
    )
    parse_status = (
        F.when(is_blank("line_text"), "blank")
        .when(reduce(and_, field_checks, F.col("_json").isNotNull()), "good")
        .otherwise("bad")
    )
    return (
        parsed.withColumns(typed_fields)
        .withColumn("verdict", parse_status)
        .withColumns(
            {
                name: F.when(F.col("verdict") == "good", F.col(name))
                for name in ORDER_SCHEMA
            }
        )
        .withColumn("line_text", F.when(F.col("verdict") == "bad", F.col("line_text")))
        .drop("_json")
    )


def _is_json_null(field: Column) -> Column:
    return field["json_type"] == "null"


def _cast_json_field(field: Column, data_type: str) -> Column:
    """Cast a JSON field to ``data_type``, returning null if its JSON type or format is invalid."""
    json_type, pattern = _JSON_FORMATS[data_type]
    is_valid = (field["json_type"] == json_type) & field["value"].rlike(pattern)
    return F.when(is_valid, field["value"].try_cast(data_type))
