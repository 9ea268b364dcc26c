"""Explicit schemas for the shop's data. Schemas are never inferred from files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Maps column names to Spark SQL types, in column order.
Columns = Mapping[str, str]

CUSTOMER_SCHEMA = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "state_id": "string",
    "datetime_created": "timestamp_ntz",
    "datetime_updated": "timestamp_ntz",
}
ORDER_SCHEMA = {
    "order_id": "string",
    "customer_id": "bigint",
    "item_id": "string",
    "item_name": "string",
    "delivered_on": "timestamp_ntz",
    "datetime_order_placed": "timestamp_ntz",
}
SALES_SCHEMA = {"deliver_date": "date", "state_id": "string", "num_orders": "bigint"}
LINE_SCHEMA = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
RULE_SCHEMA = {"dataset": "string", "rule_type": "string", "column_name": "string"}
ERASURE_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "customer_id": "bigint",
    "requested_at": "timestamp_ntz",
}

RUN_TAG_SCHEMA = {"run_tag": "string"}
AUDIT_SCHEMA = {"etl_inserted": "timestamp"} | RUN_TAG_SCHEMA
SURROGATE_KEY_SCHEMA = {"customer_surrogate_id": "string"}
VALIDITY_SCHEMA = {
    "is_current": "boolean",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

CUSTOMER_FEED_SCHEMA = CUSTOMER_SCHEMA | RUN_TAG_SCHEMA
ORDER_FEED_SCHEMA = ORDER_SCHEMA | RUN_TAG_SCHEMA
CUSTOMER_VERSION_SCHEMA = (
    SURROGATE_KEY_SCHEMA | CUSTOMER_SCHEMA | VALIDITY_SCHEMA | RUN_TAG_SCHEMA
)


def to_ddl(schema: Columns) -> str:
    """Format ``schema`` as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
