"""The declarative metric model: measures, dimensions and their source tables."""

import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from importlib.resources import files
from importlib.resources.abc import Traversable

AGGREGATES = ("sum", "count", "count_distinct", "min", "max", "mean")


@dataclass(frozen=True)
class Dimension:
    """An attribute to group and filter by.

    Attributes:
        sources: The sources that support this dimension.
        column: The fact column that holds it; `column_in` overrides this per source.
        lookup: `table.column` of its label. The `column` attribute is that table's unique key.
        if_missing: The default for null labels.
        is_entity: Whether it can be the primary entity of a request. Declare coarser ones first.
        displaces: Finer-grained dimensions that are dropped when this one is also requested.
        is_row_level: Whether it is close to the fact table's grain, in which case requests with
            and without it should not share a pre-aggregation.
        label_pattern: A regex that filter values must match in order to be applied.
        known_labels, words: Common labels and name synonyms, for parsing natural-language queries.
        listed_in: `table.column` listing all its labels if it has no lookup, also for parsing.
    """

    name: str
    sources: Sequence[str]
    column: str
    column_in: Mapping[str, str] = field(default_factory=dict)
    lookup: str | None = None
    if_missing: str | None = None
    is_entity: bool = False
    displaces: Sequence[str] = ()
    is_row_level: bool = False
    label_pattern: str | None = None
    known_labels: Sequence[str] = ()
    words: Sequence[str] = ()
    listed_in: str | None = None

    def column_of(self, source: str) -> str:
        return self.column_in.get(source, self.column)


@dataclass(frozen=True)
class Measure:
    """An aggregated value that a plan can request.

    A base measure is an `aggregate` of a `column` of one `source`. A derived measure is
    `(add - subtract) * times / per` over unrounded base measures of any sources.

    Attributes:
        places: Decimal places to round to. Leave unset for integers.
        always_ascending: Whether to rank ascending regardless of the requested sort direction.
        words: Synonyms, for parsing natural-language queries.
        inverse_words: Terms that invert the sort: the largest credit is the lowest adjustment.
        worst: Whether `low` or `high` values indicate poor performance.
    """

    name: str
    source: str | None = None
    aggregate: str = "sum"
    column: str = "*"
    add: Sequence[str] = ()
    subtract: Sequence[str] = ()
    times: int = 1
    per: str | None = None
    places: int | None = None
    always_ascending: bool = False
    words: Sequence[str] = ()
    inverse_words: Sequence[str] = ()
    worst: str = "low"

    @property
    def bases(self) -> list[str]:
        """The base measures this measure depends on; a base measure returns its own name."""
        if self.source:
            return [self.name]
        return [*self.add, *self.subtract, *([self.per] if self.per else [])]


@dataclass(frozen=True)
class MetricModel:
    """Fact tables by source name, and dimensions and measures in declaration order."""

    sources: Mapping[str, str]
    dimensions: Mapping[str, Dimension]
    measures: Mapping[str, Measure]

    @classmethod
    def load(cls, *extensions: Traversable) -> "MetricModel":
        """Load the standard model and merge in any extension TOML files."""
        sources, dimensions, measures = {}, {}, {}
        for file in (files("flightbook.plans") / "metrics.toml", *extensions):
            config = tomllib.loads(file.read_text(encoding="utf-8"))
            sources |= config.get("sources", {})
            dimensions |= {
                n: Dimension(n, **d) for n, d in config.get("dimensions", {}).items()
            }
            measures |= {
                n: Measure(n, **m) for n, m in config.get("measures", {}).items()
            }
        return cls(sources, dimensions, measures)

    def sources_of(self, measures: Sequence[str]) -> list[str]:
        """Return the sources that the given measures depend on, in declaration order."""
        used_sources = {
            self.measures[base].source
            for m in measures
            for base in self.measures[m].bases
        }
        return [source for source in self.sources if source in used_sources]

    def problems(self, get_columns: Callable[[str], Sequence[str]]) -> list[str]:
        """Return validation errors for missing tables, missing columns and invalid measures."""
        errors = []
        for owner, table, column in self._references():
            if not get_columns(table):
                errors.append(f"{owner}: there is no table {table}")
            elif column != "*" and column not in get_columns(table):
                errors.append(f"{owner}: {table} has no column {column}")
        base_measures = {
            name for name, measure in self.measures.items() if measure.source
        }
        for name, measure in self.measures.items():
            unknown_bases = [
                base for base in measure.bases if base not in base_measures
            ]
            errors += [f"{name}: {base} is no base measure" for base in unknown_bases]
            if not measure.source and not measure.add:
                errors.append(f"{name}: it needs a source or measures to add")
            if measure.aggregate not in AGGREGATES:
                errors.append(f"{name}: there is no aggregate {measure.aggregate}")
            if (
                measure.source
                and measure.column == "*"
                and measure.aggregate != "count"
            ):
                errors.append(f"{name}: {measure.aggregate} needs a column")
            if (measure.per or measure.aggregate == "mean") and measure.places is None:
                errors.append(f"{name}: a quotient needs places")
        return errors

    def _references(self) -> Iterator[tuple[str, str, str]]:
        for source, table in self.sources.items():
            yield source, table, "*"
        for name, dimension in self.dimensions.items():
            for source in dimension.sources:
                yield name, self._table_of(source), dimension.column_of(source)
            if dimension.lookup:
                table, _, label = dimension.lookup.partition(".")
                yield name, table, dimension.column
                yield name, table, label
            if dimension.listed_in:
                yield name, *dimension.listed_in.split(".")
        for name, measure in self.measures.items():
            if measure.source:
                yield name, self._table_of(measure.source), measure.column

    def _table_of(self, source: str) -> str:
        return self.sources.get(source, f"for {source}")
