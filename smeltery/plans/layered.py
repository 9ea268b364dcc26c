"""Load orchestration: build, validate and publish bronze, then silver, then gold.

Each layer's datasets are defined by a :class:`Layer`, so any layer can be swapped without changing
the orchestration.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from smeltery.plans.publishing import PublishBatch, new_run_tag, with_run_tag
from smeltery.quality.gate import (
    QualityGate,
    QualityGateError,
    GateFailures,
    raise_first_failure,
)
from smeltery.quality.rules import STANDARD_SUITES, Suites
from smeltery.session import BackgroundExecutor, run_concurrently
from smeltery.storage.scratch import materialized
from smeltery.storage.tables import TableSpec, retry_on_conflict
from smeltery.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DataFrames = Mapping[str, DataFrame]


class MissingInputError(ValueError):
    """A layer was started without a required input dataset."""


@dataclass(frozen=True)
class Step:
    """A transformation that builds one dataset.

    Attributes:
        output: the target table. A string names an intermediate dataset instead, which is
            materialized once for the layer's downstream steps and not published.
        build: takes the DataFrames listed in ``needs``, in that order. It returns the new rows of
            the run's partition, or all rows of an unpartitioned table.
        needs: the step's dependencies, as names of layer inputs or of other steps' outputs. A
            ``TableSpec`` resolves to that table's contents before this load.
        screened: whether ``build`` adds a ``reason`` column. Rows with a non-null reason are
            quarantined instead of failing the gate, so every row ends up in either the table or
            its quarantine.
    """

    output: TableSpec | str
    build: Callable[..., DataFrame]
    needs: Sequence[str | TableSpec]
    screened: bool = False

    @property
    def name(self) -> str:
        return self.output if isinstance(self.output, str) else self.output.name

    @property
    def tables(self) -> list[TableSpec]:
        """The step's target tables, in publish order."""
        if isinstance(self.output, str):
            return []
        return [self.output, self.output.quarantine] if self.screened else [self.output]

    def lacks(self, available: set[str]) -> list[str]:
        """Return the names of the step's dependencies that are missing from ``available``."""
        return [
            dep for dep in self.needs if isinstance(dep, str) and dep not in available
        ]


@dataclass(frozen=True)
class LayerResult:
    """The datasets and runs a layer published, and the errors of the runs that failed its gate."""

    datasets: DataFrames
    run_tags: Sequence[str]
    refusals: GateFailures


@dataclass(frozen=True)
class CatchUpResult:
    """The outcome of each run: already ``finished``, newly ``loaded``, or rejected by a gate."""

    finished: Sequence[str]
    loaded: Sequence[str]
    refusals: GateFailures

    @property
    def statuses(self) -> dict[str, str]:
        """Each run's status (``finished``, ``loaded`` or ``refused``), sorted by run tag."""
        runs_by_status = {
            "finished": self.finished,
            "loaded": self.loaded,
            "refused": self.refusals,
        }
        return dict(
            sorted(
                (tag, status) for status, tags in runs_by_status.items() for tag in tags
            )
        )


class Layer:
    """Datasets that are validated together and, if all of them pass, published in the order given."""

    def __init__(self, *steps: Step):
        self.steps = steps
        self.tables = [table for step in steps for table in step.tables]

    def load(
        self,
        gate: QualityGate,
        inputs: DataFrames,
        run_tags: Sequence[str] | None = None,
        after: Sequence[Future] = (),
    ) -> LayerResult:
        """Stage the datasets, validate the staged data and publish what passes (write-audit-publish).

        Args:
            run_tags: a single tag is applied to all rows. Otherwise rows keep their own tags, and
                the runs (by default all present) are written in one pass and validated separately.
                Runs that share an unpartitioned table are published all-or-nothing.
            after: futures that must succeed before anything is published.

        Raises:
            MissingInputError: if an input is missing. Raised before any work is done.
        """
        step_groups = self._waves(inputs)
        result = retry_on_conflict(
            partial(self._attempt, gate, step_groups, inputs, run_tags, after)
        )
        log.info("published %s for %s", list(result.datasets), result.run_tags)
        return result

    def runs(self, warehouse: Warehouse) -> set[str]:
        """Return the run tags published in all of the layer's partitioned tables."""
        runs_per_table = [
            set(warehouse.table(t).versions()) for t in self.tables if t.partition_by
        ]
        return set.intersection(*runs_per_table) if runs_per_table else set()

    def published(self, warehouse: Warehouse, run_tags: Sequence[str]) -> DataFrames:
        """Read the given runs from each of the layer's tables that contains all of them."""
        datasets = {}
        for table in map(warehouse.table, self.tables):
            versions = table.versions(run_tags)
            if all(versions.values()):
                datasets[table.spec.name] = table.read_versions(versions)
        return datasets

    def split(self) -> tuple[Layer, Layer]:
        """Split the layer after the last step that writes an unpartitioned table."""
        split_index = 0
        for position, step in enumerate(self.steps, start=1):
            if any(table.partition_by is None for table in step.tables):
                split_index = position
        return Layer(*self.steps[:split_index]), Layer(*self.steps[split_index:])

    def shared(self) -> Layer:
        """Return a layer without the steps that write partitioned tables."""
        return Layer(
            *(s for s in self.steps if not any(t.partition_by for t in s.tables))
        )

    def _attempt(
        self,
        gate: QualityGate,
        step_groups: list[list[Step]],
        inputs: DataFrames,
        run_tags: Sequence[str] | None,
        after: Sequence[Future],
    ) -> LayerResult:
        spark, dfs = gate.warehouse.spark, dict(inputs)
        single_run_tag = run_tags[0] if run_tags and len(run_tags) == 1 else None

        def run_step(step: Step) -> DataFrame:
            step_inputs = (
                dfs[dep] if isinstance(dep, str) else batch.stored(dep)
                for dep in step.needs
            )
            df = step.build(*step_inputs)
            if not step.tables:
                return batch.enter_context(materialized(spark, df))
            write = batch.write_screened if step.screened else batch.write
            # In an unpartitioned table, a row keeps the tag of the run that last changed it.
            return write(
                step.output, df, single_run_tag if step.output.partition_by else None
            )

        with PublishBatch(gate.warehouse, self.tables) as batch:
            for steps in step_groups:
                outputs = run_concurrently(
                    spark, *(partial(run_step, step) for step in steps)
                )
                dfs.update(zip((step.name for step in steps), outputs))
            table_names = [step.name for step in self.steps if step.tables]
            failures = gate.check(
                {name: with_run_tag(dfs[name], single_run_tag) for name in table_names}
            )
            passed_runs = [
                tag for tag in run_tags or batch.run_tags if tag not in failures
            ]
            if not passed_runs or (
                failures and not all(table.partition_by for table in self.tables)
            ):
                return LayerResult({}, [], failures)
            for future in after:
                future.result()
            return LayerResult(batch.publish(passed_runs), passed_runs, failures)

    def _waves(self, inputs: DataFrames) -> list[list[Step]]:
        """Topologically sort the steps into groups whose members can run concurrently."""
        step_groups, pending, available = [], list(self.steps), set(inputs)
        while pending:
            ready = [step for step in pending if not step.lacks(available)]
            if not ready:
                missing = pending[0].lacks(available)
                raise MissingInputError(
                    f"{pending[0].name} needs the missing datasets {missing}"
                )
            step_groups.append(ready)
            available.update(step.name for step in ready)
            pending = [step for step in pending if step not in ready]
        return step_groups


@dataclass(frozen=True)
class LayeredLoad:
    """A bronze, silver and gold pipeline and its quality gate policy.

    Attributes:
        enforce_gates: whether a gate failure aborts its run or is only recorded.
        guard_bronze: enforce the bronze gate even if the other gates are report-only.
        runs_together: let silver and gold build multiple runs in one pass. Use only with layers
            designed to pass their gates, because one failure in silver aborts all of those runs.
    """

    bronze: Layer
    silver: Layer
    gold: Layer
    enforce_gates: bool = True
    guard_bronze: bool = False
    runs_together: bool = False
    suites: Suites = field(default_factory=lambda: STANDARD_SUITES)

    @property
    def layers(self) -> list[Layer]:
        return [self.bronze, self.silver, self.gold]

    def run(
        self, warehouse: Warehouse, sources: DataFrames, run_tag: str | None = None
    ) -> str:
        """Load all of ``sources`` as one run and return its tag, by default the current minute.

        Raises:
            QualityGateError: at the first layer that fails. Earlier layers stay published.
        """
        run_tag = run_tag or new_run_tag()
        raise_first_failure(self._advance(warehouse, self.layers, sources, [run_tag]))
        return run_tag

    def resume(self, warehouse: Warehouse, run_tag: str) -> None:
        """Resume a run interrupted after bronze was published, using only the stored tables.

        Merges and partition overwrites are idempotent, so it does not matter where the run stopped.
        Its facts join to the current dimension versions, so resume it before loading a later run.
        """
        bronze_dfs = self.bronze.published(warehouse, [run_tag])
        raise_first_failure(
            self._advance(warehouse, [self.silver, self.gold], bronze_dfs, [run_tag])
        )

    def catch_up(self, warehouse: Warehouse, sources: DataFrames) -> CatchUpResult:
        """Load the unfinished runs tagged in ``sources``, oldest first.

        A run is finished once its last layer is published, so an interrupted catch-up is safe to
        rerun. A late or corrected run loaded after newer ones joins to the dimension versions that
        are current at load time. A gate failure aborts only its own run.

        Bronze is ingested in one pass over the sources, and each run then reads only its own
        partitions.
        """
        finished = next(layer for layer in reversed(self.layers) if layer.steps).runs(
            warehouse
        )
        resumed = (
            self._finish_keyed_runs(warehouse, finished)
            if self.runs_together
            else set()
        )
        skipped = ["", *finished, *resumed]
        pending_sources = {
            name: df.filter(~df.run_tag.isin(skipped)) for name, df in sources.items()
        }
        bronze_result, tag_failures = run_concurrently(
            warehouse.spark,
            partial(
                self.bronze.load, self._gate(warehouse, self.bronze), pending_sources
            ),
            partial(_reject_empty_run_tag, sources),
        )
        failures = {
            **tag_failures,
            **bronze_result.refusals,
            **self.refine(warehouse, bronze_result.run_tags),
        }
        loaded = resumed.union(bronze_result.run_tags) - failures.keys()
        return CatchUpResult(
            sorted(finished), sorted(loaded), dict(sorted(failures.items()))
        )

    def refine(
        self,
        warehouse: Warehouse,
        run_tags: Sequence[str],
        landed_in: Warehouse | None = None,
    ) -> GateFailures:
        """Load runs from bronze into silver and gold, in the given order.

        Args:
            landed_in: the warehouse to read bronze from. Defaults to ``warehouse``.
        """
        read_bronze = partial(self.bronze.published, landed_in or warehouse)
        if not (
            self.runs_together and run_tags and list(run_tags) == sorted(set(run_tags))
        ):
            return self._refine_in_turn(warehouse, read_bronze, run_tags)
        silver_result = self.silver.load(
            self._gate(warehouse, self.silver), read_bronze(run_tags), run_tags
        )
        raise_first_failure(silver_result.refusals)
        return self._advance(warehouse, [self.gold], silver_result.datasets, run_tags)

    def up_to(self, dataset: str) -> LayeredLoad:
        """Return a copy of this load that stops once ``dataset`` is published."""
        layers = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        step_names = [step.name for layer in layers.values() for step in layer.steps]
        included_names = step_names[: step_names.index(dataset) + 1]
        truncated_layers = {
            name: Layer(*(step for step in layer.steps if step.name in included_names))
            for name, layer in layers.items()
        }
        return replace(self, **truncated_layers)

    def _gate(self, warehouse: Warehouse, layer: Layer) -> QualityGate:
        enforce = self.enforce_gates or (self.guard_bronze and layer is self.bronze)
        return QualityGate(warehouse, enforce, self.suites)

    def _finish_keyed_runs(self, warehouse: Warehouse, finished: set[str]) -> set[str]:
        """Finish and return the runs whose facts an interrupted catch-up published in one batch.

        Their customers may already be in the dimension, so repeating the surrogate key lookup would
        give earlier runs the customer versions of later ones.
        """
        pending_runs = sorted(self.silver.runs(warehouse) - finished)
        if not pending_runs:
            return set()
        inputs = {
            **self.bronze.published(warehouse, pending_runs),
            **self.silver.published(warehouse, pending_runs),
        }
        self._advance(
            warehouse, [self.silver.shared(), self.gold], inputs, pending_runs
        )
        return self.gold.runs(warehouse) - finished

    def _refine_in_turn(
        self,
        warehouse: Warehouse,
        read_bronze: Callable[[list[str]], DataFrames],
        run_tags: Sequence[str],
    ) -> GateFailures:
        """Load runs sequentially, finishing each in the background while the next run's merge is built.

        Everything is still published in run order. A report-only gate cannot block the dimension
        from being published, so in that mode the facts are also built in the background.
        """
        merge_layer, deferred_layer = (
            (self.silver, Layer()) if self.enforce_gates else self.silver.split()
        )
        finish_run = partial(self._advance, warehouse, [deferred_layer, self.gold])
        gate = self._gate(warehouse, merge_layer)
        failures = {}
        futures = []
        with BackgroundExecutor(warehouse.spark) as executor:
            for run_tag in run_tags:
                bronze_dfs = read_bronze([run_tag])
                merge_result = merge_layer.load(
                    gate, bronze_dfs, [run_tag], after=futures
                )
                failures |= merge_result.refusals
                if merge_result.run_tags:
                    inputs = {**bronze_dfs, **merge_result.datasets}
                    futures.append(executor.start(finish_run, inputs, [run_tag]))
        for future in futures:
            failures |= future.result()
        return failures

    def _advance(
        self,
        warehouse: Warehouse,
        layers: Sequence[Layer],
        inputs: DataFrames,
        run_tags: Sequence[str],
    ) -> GateFailures:
        """Load ``layers`` in order, stopping at the first whose gate rejects a run."""
        for layer in (layer for layer in layers if layer.steps):
            result = layer.load(self._gate(warehouse, layer), inputs, run_tags)
            if result.refusals:
                return result.refusals
            inputs = {**inputs, **result.datasets}
        return {}


def _reject_empty_run_tag(sources: DataFrames) -> GateFailures:
    """Report rows with an empty run tag as a separate failed run, since it cannot name a partition."""
    invalid_sources = [
        name for name, df in sources.items() if not df.filter("run_tag = ''").isEmpty()
    ]
    return {"": QualityGateError("", invalid_sources)} if invalid_sources else {}
