"""Registry of streaming jobs by name. Each job reads new files from an extract's directories."""

from collections.abc import Callable

from smeltery.plans.entities import current_customer_states
from smeltery.sources.extract import Extract
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.accounts import keep_customer_history, match_first_week_orders
from smeltery.streaming.ingest import ingest_order_files
from smeltery.streaming.jobs import StreamJob
from smeltery.streaming.marts import count_deliveries, maintain_sales_mart
from smeltery.streaming.monitor import monitor_orders
from smeltery.streaming.orders import (
    drop_resent_copies,
    keep_latest_orders,
    assign_streaming_surrogate_keys,
)
from smeltery.streaming.visits import keep_visits

StreamJobFactory = Callable[[Warehouse, Extract], StreamJob]


def _make_job_factory(
    build_job: Callable[..., StreamJob], *source_tables: str
) -> StreamJobFactory:
    return lambda warehouse, extract: build_job(
        warehouse, *map(extract.stream, source_tables)
    )


def _build_facts_job(warehouse: Warehouse, extract: Extract) -> StreamJob:
    return assign_streaming_surrogate_keys(
        warehouse, extract.stream("order_feed"), extract.dimension
    )


def _build_sales_mart_job(warehouse: Warehouse, extract: Extract) -> StreamJob:
    customer_states = current_customer_states(extract.dimension)
    return maintain_sales_mart(warehouse, extract.stream("order_feed"), customer_states)


STREAMS: dict[str, StreamJobFactory] = {
    "order-files": _make_job_factory(ingest_order_files, "order_bucket"),
    "distinct-orders": _make_job_factory(drop_resent_copies, "order_feed"),
    "latest-orders": _make_job_factory(keep_latest_orders, "order_feed"),
    "customer-history": _make_job_factory(keep_customer_history, "customer_feed"),
    "facts": _build_facts_job,
    "sales-mart": _build_sales_mart_job,
    "deliveries": _make_job_factory(count_deliveries, "order_feed"),
    "quality": _make_job_factory(monitor_orders, "order_feed"),
    "first-week": _make_job_factory(
        match_first_week_orders, "customer_feed", "order_feed"
    ),
    "visits": _make_job_factory(keep_visits, "order_feed"),
}
