"""Write a book's models to storage and register them in the catalog."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from flightbook.functions.periods import DEFAULT_AS_OF
from flightbook.functions.sql_text import literal
from flightbook.incremental.contracts import apply_line_item_updates
from flightbook.operators.restatements import apply_reports
from flightbook.session import run_concurrently
from flightbook.sources.catalog import Layer
from flightbook.sources.folders import Folder, Journal
from flightbook.sources.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_DAY_KEYS,
    ENTITIES,
    SCHEMAS,
    get_schema_ddl,
)
from flightbook.sources.tables import read_table_at, table_path
from flightbook.sources.versioned import Version, VersionedTable
from flightbook.warehouse import descriptions
from flightbook.warehouse.book import Book
from flightbook.warehouse.models import INTERMEDIATES, MARTS, MODELS

REFRESH_TIMESTAMP_COLUMN = "meta_refreshed_at"

DELIVERY_FACT = "fct_delivery_daily"
PACING_FACT = "fct_line_items"
# Tables of the active feed records applied since the last full build.
APPLIED_REPORTS = "applied_reports"
APPLIED_UPDATES = "applied_updates"

# Maps each feed to the source table it upserts into and the upsert key.
_FEED_UPSERT_TARGETS = {
    APPLIED_REPORTS: ("delivery_daily", DELIVERY_DAY_KEYS),
    APPLIED_UPDATES: ("line_items", ["line_item_id"]),
}
_DELIVERY_DEPENDENT_MARTS = ("dim_line_items", PACING_FACT)
_PARTITION_COLUMNS = {
    DELIVERY_FACT: "reporting_month",
    PACING_FACT: "pacing_as_of_date",
    APPLIED_REPORTS: "reporting_month",
}


def source_paths(folder: str) -> dict[str, str]:
    """Return the paths of the five source tables in an input folder."""
    return {entity: table_path(folder, entity) for entity in ENTITIES}


def load_source_book(
    spark: SparkSession,
    sources: Mapping[str, str],
    as_of: date,
    hot_keys: list[str] | None = None,
) -> Book:
    """Load a book from the source tables at the given paths."""
    tables = {name: read_table_at(spark, path, name) for name, path in sources.items()}
    return Book(spark, tables, as_of, hot_keys)


def _get_layer_name(table: str) -> str:
    return "mart" if table in MARTS else "feeds"


def _with_table_metadata(df: DataFrame) -> DataFrame:
    timestamped_df = df.selectExpr(
        "*", f"current_timestamp() AS {REFRESH_TIMESTAMP_COLUMN}"
    )
    fields = [
        StructField(
            f.name,
            f.dataType,
            metadata={"comment": descriptions.COLUMN_DESCRIPTIONS[f.name]},
        )
        for f in timestamped_df.schema
    ]
    return timestamped_df.to(StructType(fields))


def _with_stored_marts(book: Book, marts: Mapping[str, DataFrame]) -> Book:
    """Return the book backed by the given materialized marts.

    The stored delivery fact has the same rows as the deduplicated delivery model, so it replaces
    that model too. This avoids repeating the largest shuffle of the build.
    """
    overrides = dict(marts)
    if DELIVERY_FACT in marts:
        deduplicated_df = marts[DELIVERY_FACT].selectExpr(*DELIVERY_COLUMNS)
        overrides["int_delivery_daily_deduplicated"] = deduplicated_df
    return book.with_tables(**overrides)


class Warehouse:
    """A published warehouse at a storage path.

    Marts are tables in the `mart` schema. Sources and intermediate models are views in `staging`
    and `intermediate`, and include the active records from `feeds`. The files are the source of
    truth, so a session without a persistent metastore can also `open` the warehouse.

    Commits are atomic: readers resolve every table version from a single build record. Even if a
    change is interrupted, they see all tables either before or after it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._builds = Journal(spark, f"{path}/_builds")

    def table(self, name: str) -> VersionedTable:
        path = f"{self.path}/{_get_layer_name(name)}/{name}"
        return VersionedTable(self.spark, path, _PARTITION_COLUMNS.get(name))

    def build(self, sources: Mapping[str, str], as_of: date = DEFAULT_AS_OF) -> Book:
        """Run a full rebuild from the given source paths and return the materialized book."""
        book = self.publish_marts(
            load_source_book(self.spark, sources, as_of), sources=sources
        )
        self.publish_views(sources, as_of)
        return book

    def is_built(self) -> bool:
        return len(self._builds) > 0

    def versions(self, as_built: bool = False) -> dict[str, Version]:
        """Return the current table versions, or those of the last full build if `as_built`."""
        entries = self._latest_build()["as_built" if as_built else "tables"]
        return {name: Version(**entry) for name, entry in entries.items()}

    def open(self, as_of: date | None = None) -> Book:
        """Load the latest build's stored marts and its sources, merged with the applied feeds.

        Reports and measures use a single pacing snapshot: `as_of` if given, otherwise the build's
        as-of date, falling back to the latest snapshot if that date is no longer stored.
        """
        build = self._latest_build()
        versions = {name: Version(**entry) for name, entry in build["tables"].items()}
        tables = {
            name: self.table(name).read(version=v) for name, v in versions.items()
        }
        build_as_of = date.fromisoformat(build["as_of"])
        book = load_source_book(
            self.spark, build["sources"], build_as_of, build["hot_line_items"]
        )
        if APPLIED_UPDATES in tables:
            line_items_df = apply_line_item_updates(
                book["line_items"], tables.pop(APPLIED_UPDATES)
            )
            book = book.with_tables(line_items=line_items_df)
        if APPLIED_REPORTS in tables:
            delivery_df = apply_reports(
                book["delivery_daily"], tables.pop(APPLIED_REPORTS)
            )
            book = book.with_tables(delivery_daily=delivery_df.drop("received_at"))

        dates = [date.fromisoformat(p) for p in versions[PACING_FACT].partitions] or [
            build_as_of
        ]
        if as_of and as_of not in dates:
            raise FileNotFoundError(f"the warehouse has no pacing as of {as_of}")
        snapshot_date = as_of or (build_as_of if build_as_of in dates else dates[-1])
        return _with_stored_marts(book, tables).with_snapshots(
            tables[PACING_FACT], snapshot_date
        )

    def register(self) -> None:
        """Register the latest build in this session's catalog without rebuilding anything."""
        build = self._latest_build()
        self.publish_views(build["sources"], date.fromisoformat(build["as_of"]))
        self._register_tables(self.versions())

    def stage(
        self, name: str, df: DataFrame, partitions: Collection[str] = ()
    ) -> Version:
        """Write an uncommitted version that replaces a whole table or only the given partitions."""
        version = self.table(name).stage(
            _with_table_metadata(df) if name in MARTS else df
        )
        if not partitions or not (base := self.versions().get(name)):
            return version
        retained = [
            path for path in base.folders if path.rpartition("=")[2] not in partitions
        ]
        return replace(version, folders=[*retained, *version.folders])

    def commit(
        self, staged: Mapping[str, Version], build_metadata: Mapping | None = None
    ) -> None:
        """Commit staged tables atomically, as an update or, with `build_metadata`, a full build."""
        tables = {name: asdict(version) for name, version in staged.items()}
        num_builds = len(self._builds)
        if build_metadata:
            self._builds.add(
                num_builds + 1, {**build_metadata, "tables": tables, "as_built": tables}
            )
        elif num_builds:
            build = self._latest_build()
            self._builds.add(
                num_builds + 1, build | {"tables": build["tables"] | tables}
            )
        self.settle(staged)

    def settle(self, versions: Mapping[str, Version]) -> None:
        """Sync the given tables' journals and catalog entries with the build record."""
        for name, version in versions.items():
            table = self.table(name)
            current = table.current()
            if not current or current.write != version.write:
                table.commit(
                    replace(version, number=current.number + 1 if current else 1)
                )
        self._register_tables(versions)

    def publish_marts(
        self,
        book: Book,
        marts: Sequence[str] = MARTS,
        sources: Mapping[str, str] | None = None,
    ) -> Book:
        """Atomically replace the given marts and return the book backed by the written tables.

        Publishing all marts with the book's `sources` paths is recorded as a full build.
        """
        staged: dict[str, Version] = {}
        mart_dfs: dict[str, DataFrame] = {}

        def stage(source_book: Book, mart: str) -> None:
            staged[mart] = self.stage(mart, source_book[mart])
            mart_dfs[mart] = self.table(mart).read(version=staged[mart])
            if mart == DELIVERY_FACT:
                fact_book = _with_stored_marts(source_book, {mart: mart_dfs[mart]})
                run_concurrently(
                    self.spark, [partial(stage, fact_book, name) for name in deferred]
                )

        deferred = [
            m
            for m in marts
            if m in _DELIVERY_DEPENDENT_MARTS and DELIVERY_FACT in marts
        ]
        run_concurrently(
            self.spark, [partial(stage, book, m) for m in marts if m not in deferred]
        )
        build_metadata = sources and {
            "sources": {
                name: Folder(self.spark, path).path for name, path in sources.items()
            },
            "as_of": book.as_of.isoformat(),
            "hot_line_items": book.hot_line_items(),
        }
        self.commit(staged, build_metadata if len(staged) == len(MARTS) else None)
        return _with_stored_marts(book, mart_dfs)

    def publish_views(
        self,
        sources: Mapping[str, str],
        as_of: date,
        models: Collection[str] = INTERMEDIATES,
    ) -> None:
        """Replace the staging views and the views of the given intermediate models."""
        for name, path in sources.items():
            self._put_source(name, path, f"SELECT * FROM source.{name}")

        intermediate = Layer(self.spark, "intermediate", self.path)
        views = {name: f"staging.stg_{name}" for name in ENTITIES}
        views |= {name: f"intermediate.{name}" for name in INTERMEDIATES}
        for name in INTERMEDIATES:
            if name in models:
                query = MODELS[name].query.format(
                    as_of=literal(as_of), terms_hint="", **views
                )
                intermediate.put_view(
                    name, query, descriptions.TABLE_DESCRIPTIONS[name]
                )

    def _latest_build(self) -> dict:
        build = self._builds.latest()
        if build is None:
            raise FileNotFoundError(f"no warehouse has been built at {self.path}")
        return build

    def _put_source(self, name: str, path: str, staging_query: str) -> None:
        description = descriptions.TABLE_DESCRIPTIONS[name]
        Layer(self.spark, "source", self.path).put_table(
            name, get_schema_ddl(name), path, description
        )
        Layer(self.spark, "staging", self.path).put_view(
            f"stg_{name}", staging_query, description
        )

    def _show_in_staging(self, feed: str) -> None:
        """Redefine the staging view to upsert a feed's records over the source, as in the marts."""
        source, join_keys = _FEED_UPSERT_TARGETS[feed]
        columns = ", ".join(SCHEMAS[source])
        upsert_query = f"""
            SELECT {columns} FROM source.{source} ANTI JOIN feeds.{feed} USING ({", ".join(join_keys)})
            UNION ALL
            SELECT {columns} FROM feeds.{feed}"""
        self._put_source(source, self._latest_build()["sources"][source], upsert_query)

    def _register_tables(self, versions: Mapping[str, Version]) -> None:
        layers = {
            name: Layer(self.spark, name, self.path)
            for name in {*map(_get_layer_name, versions)}
        }
        for name, version in versions.items():
            table = self.table(name)
            root = Folder(self.spark, table.path).path
            layers[_get_layer_name(name)].put_table(
                name,
                StructType.fromJson(version.schema).toNullable().toDDL(),
                f"{root}/{version.write}",
                descriptions.TABLE_DESCRIPTIONS[name],
                table.partition_by,
                {
                    folder.rpartition("=")[2]: f"{root}/{folder}"
                    for folder in version.folders
                },
            )
            if name in _FEED_UPSERT_TARGETS:
                self._show_in_staging(name)


def open_book(spark: SparkSession, folder: str) -> Book:
    """Load a book from a folder containing either a published warehouse or the input tables."""
    warehouse = Warehouse(spark, folder)
    return warehouse.open() if warehouse.is_built() else Book.from_folder(spark, folder)
