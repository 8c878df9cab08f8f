"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and each step is an aggregation and a join, so no neighbourhood is held in one task.
"""

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize, materialize_with_metric


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_keys(edges, ["high"], "min(low) AS lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).toDF("low", "lowest")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its smallest neighbour."""
    return edges.join(_find_min_neighbours(edges), "high", "left").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (`id`, `component`) for a graph given as a two-column edge list.

    Each component is identified by its smallest id, which has no row of its own in the output.
    """
    src, dst = pairs.columns
    ordered = pairs.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    edges = materialize(ordered, "components")
    changed = True
    while changed:
        next_edges = _small_star(_large_star(edges))
        deduplicated = next_edges.groupBy("high", "low").agg(
            *exprs("any(moved) AS moved")
        )
        edges, changed = materialize_with_metric(
            deduplicated, "components", "any(moved)"
        )
    return edges.selectExpr("high AS id", "low AS component")
