"""Access to the input tables and derived models of one book of business."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.functions.periods import DEFAULT_AS_OF
from flightbook.functions.sql_text import is_in, literal
from flightbook.operators.joins import fits_broadcast, find_hot_keys, prefilter_by_keys
from flightbook.operators.stacking import union_by_name
from flightbook.sources.schemas import DELIVERY_COLUMNS, SCHEMAS
from flightbook.sources.scratch import materialize
from flightbook.sources.tables import InputFolder
from flightbook.warehouse.models import MODELS, Model


def _empty_table_sql(table: str) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in SCHEMAS[table].items()
    )
    return f"(SELECT {null_columns} LIMIT 0)"


class Book:
    """A catalog of tables by name. Models that are not supplied are derived lazily.

    Reports and analyses take a Book, so the same code runs on a published warehouse or directly
    on source tables, where Spark computes only the columns and rows that the result needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        as_of: date = DEFAULT_AS_OF,
        known_hot_keys: list[str] | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self._tables = tables
        self._derived: dict[tuple[str, frozenset[str]], DataFrame] = {}
        self._snapshots: DataFrame | None = None
        self._hot_line_items = cache(
            lambda: find_hot_keys(tables["delivery_daily"], "line_item_id")
        )
        if known_hot_keys is not None:
            self._hot_line_items = lambda: known_hot_keys

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
    ) -> "Book":
        """Create a book from a folder of `<table>.parquet` input tables."""
        return cls(spark, InputFolder(spark, folder), as_of)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._given(name)
            if name in self._tables
            else self._derive(name, frozenset())
        )

    def select(self, name: str, *columns: str) -> DataFrame:
        """Select columns from a table, pruning lookup joins that supply none of them.

        Spark cannot eliminate those joins itself, as it does not know that their keys are unique.
        """
        if name in self._tables:
            return self._given(name).selectExpr(*columns)
        lookups = MODELS[name].lookups.items()
        pruned_lookups = frozenset(
            table for table, lookup_cols in lookups if lookup_cols.isdisjoint(columns)
        )
        return self._derive(name, pruned_lookups).selectExpr(*columns)

    def columns(self, name: str) -> list[str]:
        """Return a table's column names, or an empty list if the book has no such table."""
        if name in self._tables:
            return self._tables[name].columns
        return (
            list(MODELS[name].columns or self[name].columns) if name in MODELS else []
        )

    def with_tables(self, **tables: DataFrame) -> "Book":
        """Return a copy of the book with the given tables or models overridden."""
        book = Book(self.spark, ChainMap(tables, self._tables), self.as_of)
        if "delivery_daily" not in tables:
            book._hot_line_items = self._hot_line_items
        if "fct_line_items" not in tables:
            book._snapshots = self._snapshots
        return book

    def with_snapshots(self, snapshots_df: DataFrame, as_of: date) -> "Book":
        """Return a book with pacing snapshots. Reports and measures see only the `as_of` one."""
        book = self.with_tables(
            fct_line_items=snapshots_df.filter(snapshots_df.pacing_as_of_date == as_of)
        )
        book.as_of, book._snapshots = as_of, snapshots_df
        return book

    def as_stored(self) -> "Book":
        """Return a book that exposes all pacing snapshots, for read queries and data tests."""
        return (
            self
            if self._snapshots is None
            else self.with_tables(fct_line_items=self._snapshots)
        )

    def pacing_dates(self) -> list[date]:
        """Return the pacing fact's as-of dates. At most one per day, so safe to collect."""
        if "fct_line_items" not in self._tables:
            return [self.as_of]
        (dates,) = (
            self["fct_line_items"].selectExpr("collect_set(pacing_as_of_date)").first()
        )
        return sorted(dates) or [self.as_of]

    def deduplicated(self) -> "Book":
        """Return a book with deduplicated delivery materialized for reuse across models."""
        name = "int_delivery_daily_deduplicated"
        if name in self._tables:
            return self
        return self.with_tables(**{name: materialize(self[name], "delivery")})

    def priced(self) -> "Book":
        """Return a book with priced delivery materialized, so queries share one join to terms."""
        if "fct_delivery_daily" in self._tables:
            return self
        revenue_df = materialize(self["int_delivery_daily_revenue"], "revenue")
        return self.with_tables(
            int_delivery_daily_revenue=revenue_df,
            int_delivery_daily_deduplicated=revenue_df.selectExpr(*DELIVERY_COLUMNS),
        )

    def hot_line_items(self) -> list[str] | None:
        """Return the hot keys `by_line_item` isolates, or None if line items can be broadcast."""
        return None if self._has_few_line_items else self._hot_line_items()

    def focused_on(self, line_items: DataFrame) -> "Book":
        """Return a book with delivery prefiltered to the given line items, when that is cheap.

        Spark does not push such a filter through deduplication by itself. As with
        `prefilter_by_keys`, other rows may remain, so callers must still apply their own filter.
        """
        table = (
            "fct_delivery_daily"
            if "fct_delivery_daily" in self._tables
            else "delivery_daily"
        )
        return self.with_tables(
            **{table: prefilter_by_keys(self[table], line_items, "line_item_id")}
        )

    def by_line_item(self, transform: Callable[["Book"], DataFrame]) -> DataFrame:
        """Apply a transform with skew handling. It must treat each line item independently.

        If the line items can be broadcast, this is just `transform(self)`. Otherwise the book is
        split in two. Delivery for non-hot line items is repartitioned by id once, and
        deduplication, joins, aggregations and windows all reuse that shuffle. Delivery for the few
        hot keys stays distributed across the cluster, and their contract terms are broadcast.
        """
        return union_by_name(map(transform, self._parts))

    def lookup(self, lookup_df: DataFrame, *other_sources: DataFrame) -> DataFrame:
        """Prepare a DataFrame with at most one row per line item for a join to delivery.

        Spark estimates a join's size as the product of its inputs, so it would shuffle delivery
        rather than broadcast the lookup. The real size is bounded by `line_items` and any other
        table that contributes rows, so the lookup is broadcast if all of those pass the size check.
        """
        can_broadcast = self._has_few_line_items and all(
            map(fits_broadcast, other_sources)
        )
        return F.broadcast(lookup_df) if can_broadcast else lookup_df

    @cached_property
    def _has_few_line_items(self) -> bool:
        return fits_broadcast(self["line_items"])

    @cached_property
    def _parts(self) -> list["Book"]:
        if self._has_few_line_items:
            return [self]
        hot_keys = self._hot_line_items()
        is_hot = is_in("line_item_id", hot_keys)
        non_hot_book = _NonHotLineItems(self, f"{is_hot} IS NOT TRUE")
        return (
            [non_hot_book, _HotLineItems(self, is_hot)] if hot_keys else [non_hot_book]
        )

    def _given(self, name: str) -> DataFrame:
        return self._tables[name]

    def _can_share_shuffle(self, model: Model) -> bool:
        """Return whether the model's aggregation can reuse the deduplication shuffle.

        Sums already tolerate skew, so this reuse is the only reason to split off their hot keys.
        """
        return (
            model.sums_by_line_item
            and "int_delivery_daily_deduplicated" not in self._tables
        )

    def _derive(self, name: str, pruned_lookups: frozenset[str]) -> DataFrame:
        """Inline a model and its upstream models into a single query over the supplied tables."""
        inputs: dict[str, DataFrame] = {}

        def resolve_relation(table: str) -> str:
            if table in pruned_lookups:
                return _empty_table_sql(table)
            if table in self._tables:
                inputs[table] = self._given(table)
                return f"{{{table}}}"
            model = MODELS[table]
            joins_terms = (
                model.joins_delivery_to_terms and "line_items" not in pruned_lookups
            )
            if (joins_terms or self._can_share_shuffle(model)) and self._parts != [
                self
            ]:
                inputs[table] = self.by_line_item(
                    lambda subset: subset._derive(table, pruned_lookups)
                )
                return f"{{{table}}}"
            hint = (
                "/*+ BROADCAST */" if joins_terms and self._has_few_line_items else ""
            )
            upstream_sql = {source: resolve_relation(source) for source in model.reads}
            return f"({model.query.format(as_of=literal(self.as_of), terms_hint=hint, **upstream_sql)})"

        if (name, pruned_lookups) not in self._derived:
            query = f"SELECT * FROM {resolve_relation(name)}"
            self._derived[name, pruned_lookups] = self.spark.sql(query, **inputs)
        return self._derived[name, pruned_lookups]


class _LineItemSubset(Book):
    """A book that applies a line item filter to every table with a `line_item_id` column."""

    def __init__(self, parent: Book, condition: str):
        super().__init__(parent.spark, parent._tables, parent.as_of)
        self._condition = condition
        self._parts = [self]

    def with_tables(self, **tables: DataFrame) -> Book:
        return type(self)(super().with_tables(**tables), self._condition)

    def _given(self, name: str) -> DataFrame:
        df = self._tables[name]
        return df.filter(self._condition) if "line_item_id" in df.columns else df


class _NonHotLineItems(_LineItemSubset):
    """The high-cardinality, unskewed line items, whose delivery can be partitioned by id."""

    _has_few_line_items = False

    def _given(self, name: str) -> DataFrame:
        df = super()._given(name)
        return df.repartition("line_item_id") if name == "delivery_daily" else df


class _HotLineItems(_LineItemSubset):
    """The hot line items. There are at most `MAX_HOT_KEYS`, so lookups can always be broadcast."""

    _has_few_line_items = True

    def lookup(self, lookup_df: DataFrame, *other_sources: DataFrame) -> DataFrame:
        return F.broadcast(lookup_df)
