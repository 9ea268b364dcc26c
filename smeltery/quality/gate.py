"""The quality gate before each layer: validate every run's datasets and record the results."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.quality.rules import STANDARD_SUITES, Suites, evaluate_suites
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULT_SCHEMA = {
    "dataset": "string",
    "run_tag": "string",
    "rule_type": "string",
    "column_name": "string",
    "element_count": "bigint",
    "unexpected_count": "bigint",
    "success": "boolean",
}
# Each validation writes its own partition, so concurrent loads can append without conflicts.
QUALITY_RESULTS = TableSpec(
    "quality_results",
    RESULT_SCHEMA | {"validated_at": "timestamp", "validation_id": "string"},
    partition_by="validation_id",
)


class QualityGateError(Exception):
    """A run's datasets failed validation, which blocks the run from publishing their layer."""

    def __init__(self, run_tag: str, datasets: Sequence[str]):
        self.run_tag = run_tag
        self.datasets = sorted(datasets)
        super().__init__(
            f"run {run_tag} failed the quality gate: {', '.join(self.datasets)}"
        )


# Errors for failed runs, keyed by run tag.
GateFailures = Mapping[str, QualityGateError]


def raise_first_failure(failures: GateFailures) -> None:
    """Raise the error for the earliest failed run, if any."""
    if failures:
        raise failures[min(failures)]


@dataclass(frozen=True)
class QualityGate:
    """Validates each dataset against the suite of the same name.

    With ``enforce`` off, failures are only reported.
    """

    warehouse: Warehouse
    enforce: bool = True
    suites: Suites = field(default_factory=lambda: STANDARD_SUITES)

    def record(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        """Validate each run separately, append the results, and return them as stored."""
        results = evaluate_suites(datasets, self.suites, by=["run_tag"]).withColumns(
            {
                "validated_at": F.current_timestamp(),
                "validation_id": F.lit(
                    f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
                ),
            }
        )
        return (
            self.warehouse.table(QUALITY_RESULTS)
            .replace(results)
            .select(*RESULT_SCHEMA)
        )

    def check(self, datasets: Mapping[str, DataFrame]) -> GateFailures:
        """Record results for the datasets that have a suite, and return the failures by run tag."""
        to_validate = {
            name: df for name, df in datasets.items() if self.suites.get(name)
        }
        return self.refusals(self.record(to_validate)) if to_validate else {}

    def require(self, datasets: Mapping[str, DataFrame]) -> None:
        """Like :meth:`check`, but raise the error for the earliest failed run."""
        raise_first_failure(self.check(datasets))

    def refusals(self, results: DataFrame) -> GateFailures:
        """Log the failed runs in ``results`` and, if enforcing, return the errors in run order."""
        failed_by_run: dict[str, set[str]] = {}
        for run_tag, dataset in (
            results.filter("NOT success").select("run_tag", "dataset").collect()
        ):
            failed_by_run.setdefault(run_tag, set()).add(dataset)
        errors = {
            tag: QualityGateError(tag, failed_by_run[tag])
            for tag in sorted(failed_by_run)
        }
        for error in errors.values():
            log.log(logging.WARNING if self.enforce else logging.INFO, "%s", error)
        return errors if self.enforce else {}
