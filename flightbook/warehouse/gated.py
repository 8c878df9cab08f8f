"""A build that publishes nothing downstream of a model that fails a data test."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.periods import DEFAULT_AS_OF
from flightbook.quality.checks import Check
from flightbook.quality.suite import WAREHOUSE_CHECKS
from flightbook.quality.verdict import verify
from flightbook.sources.tables import create_literal_table
from flightbook.warehouse.book import Book
from flightbook.warehouse.models import (
    ALL_MODELS,
    INTERMEDIATES,
    MARTS,
    MODELS,
    get_upstream_models,
)
from flightbook.warehouse.store import Warehouse, load_source_book


@dataclass(frozen=True)
class GatedBuildResult:
    """Failed test counts for each built model. Models without an entry were skipped."""

    failed_tests: Mapping[str, int]

    def status(self, model: str) -> str:
        if model not in self.failed_tests:
            return "skipped"
        return "failed" if self.failed_tests[model] else "passed"

    @property
    def passed(self) -> bool:
        """Whether every model was built and passed its tests."""
        return all(self.status(model) == "passed" for model in ALL_MODELS)

    def statuses(self, spark: SparkSession) -> DataFrame:
        rows = [
            (model, self.status(model), self.failed_tests.get(model))
            for model in ALL_MODELS
        ]
        return create_literal_table(
            spark, rows, "model string, status string, failed_tests bigint"
        )


def _get_upstream_sources(model: str) -> set[str]:
    if model not in MODELS:
        return {model}
    return set().union(*map(_get_upstream_sources, MODELS[model].reads))


def _publish_validated_views(
    warehouse: Warehouse,
    sources: Mapping[str, str],
    as_of: date,
    failure_counts: Mapping[str, int],
) -> None:
    """Publish the sources that are safe to update and the built views that depend only on them.

    Views reflect changes to their sources, so a source must keep its previous version if it
    failed a test or feeds an existing view that was skipped.
    """
    table_exists = warehouse.spark.catalog.tableExists
    skipped_views = [
        v
        for v in INTERMEDIATES
        if v not in failure_counts and table_exists(f"intermediate.{v}")
    ]
    pinned_sources = set().union(*map(_get_upstream_sources, skipped_views))
    publishable = {
        name: path
        for name, path in sources.items()
        if not failure_counts[name] and name not in pinned_sources
    }
    views = [
        view
        for view in failure_counts
        if _get_upstream_sources(view) <= publishable.keys()
    ]
    warehouse.publish_views(publishable, as_of, views)


def build_gated(
    warehouse: Warehouse,
    sources: Mapping[str, str],
    as_of: date = DEFAULT_AS_OF,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> GatedBuildResult:
    """Build and test models in dependency order, each only after its upstream models pass.

    A skipped mart or view keeps its previous version. A mart with valid inputs is written first
    and tested afterwards, so a published mart can still fail its own tests.
    """
    book = load_source_book(warehouse.spark, sources, as_of)
    failure_counts: dict[str, int] = {}

    def get_ready_models(models: Sequence[str]) -> list[str]:
        pending = [model for model in models if model not in failure_counts]
        return [
            m
            for m in pending
            if all(failure_counts.get(source) == 0 for source in get_upstream_models(m))
        ]

    def run_checks(target_book: Book, models: Sequence[str]) -> None:
        failure_counts.update(dict.fromkeys(models, 0))
        runnable_checks = [
            c
            for c in checks
            if c.model in models and all(m in failure_counts for m in c.also_reads)
        ]
        for result in verify(target_book, runnable_checks).failed:
            failure_counts[result.model] += 1

    views = [model for model in ALL_MODELS if model not in MARTS]
    while ready_views := get_ready_models(views):
        run_checks(book, ready_views)
    _publish_validated_views(warehouse, sources, as_of, failure_counts)
    if ready_marts := get_ready_models(MARTS):
        run_checks(warehouse.publish_marts(book, ready_marts, sources), ready_marts)
    return GatedBuildResult(failure_counts)
