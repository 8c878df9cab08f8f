"""Traverse parent-child hierarchies of arbitrary depth.

Both operators use pointer jumping: each pass replaces a node's pointer with its target's pointer,
so the jump distance multiplies and the number of passes is logarithmic in the depth. There is
always one row per node; the transitive closure is never materialized. Parent links may reference
unknown ids or form cycles.
"""

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize_with_metric

# Jumps per pass over the same materialized links. With n jumps, the distance grows (n + 1)-fold.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve the root of each (`id`, `parent`) node, returning (`id`, `status`, `root`, `depth`).

    The status is `rooted` if the path ends at a node that is its own parent, `dangling` if it ends
    at an unknown id, and `loop` if it enters a cycle. Only rooted nodes have a root and a depth.
    """
    nodes = edges.selectExpr(
        "id",
        "parent AS target",
        "int(id <> parent) AS depth",
        "IF(id = parent, 'rooted', NULL) AS status",
    )
    prev_unresolved_count = None
    while True:
        targets = nodes.toDF("target", "next_target", "next_depth", "next_status")
        active = nodes.filter("status IS NULL")
        for _ in range(_JUMPS_PER_PASS):
            active = active.join(targets, "target", "left").selectExpr(
                "id",
                "next_target AS target",
                "try_add(depth, next_depth) AS depth",
                "IF(next_target IS NULL, 'dangling', next_status) AS status",
            )
        updated = active.union(nodes.filter("status IS NOT NULL"))
        nodes, unresolved_count = materialize_with_metric(
            updated, "roots", "count_if(status IS NULL)"
        )
        # Each pass resolves at least one node unless all remaining paths lead into cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return nodes.selectExpr(
        "id",
        "coalesce(status, 'loop') AS status",
        "IF(status = 'rooted', target, NULL) AS root",
        "IF(status = 'rooted', depth, NULL) AS depth",
    )


def _propagate_totals(nodes: DataFrame) -> DataFrame:
    """Run one pass of `aggregate_descendants`.

    At jump distance m, `target` is the ancestor m levels up, `size` and `total` cover descendants
    fewer than m levels down, and `lowest` is the smallest id on the path to the target. Propagating
    the sums to the ancestors at m, 2m, ... extends them without double counting. A node is
    `unsettled` while its `lowest` is still decreasing, or if the longer jump no longer reaches it.
    """
    targets = nodes.selectExpr(
        "id AS target", "target AS next_target", "lowest AS next_lowest"
    )
    paths = nodes.selectExpr("*", "lowest AS was_lowest", "array(id) AS path")
    for _ in range(_JUMPS_PER_PASS):
        paths = paths.join(targets, "target", "left").selectExpr(
            "amount",
            "size",
            "total",
            "was_lowest",
            "concat(path, array(target)) AS path",
            "next_target AS target",
            "least(lowest, next_lowest) AS lowest",
        )
    last_step = _JUMPS_PER_PASS + 1
    node_exprs = [
        f"max(IF(step = 0, {name}, NULL)) AS {name}"
        for name in ("amount", "target", "lowest")
    ]
    return (
        paths.selectExpr("*", "posexplode(concat(path, array(target))) AS (step, id)")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *exprs(
                *node_exprs,
                f"sum(IF(step < {last_step}, size, 0)) AS size",
                f"sum(IF(step < {last_step}, total, 0)) AS total",
                f"any(step = {last_step}) AS is_reached",
                f"any(step = 1) <> any(step = {last_step})"
                " OR any(step = 0 AND target IS NOT NULL AND lowest < was_lowest) AS unsettled",
            )
        )
        .filter("amount IS NOT NULL")
    )


def aggregate_descendants(edges: DataFrame) -> DataFrame:
    """Roll up (`id`, `parent`, `amount`) nodes, returning (`id`, `amount`, `size`, `total`).

    `size` and `total` are the count and sum over the node and all its descendants, each counted
    once. Nodes in a cycle are mutually reachable, so they share results. Amounts must not be null.
    """
    nodes = edges.selectExpr(
        "id",
        "amount",
        "nullif(parent, id) AS target",
        "id AS lowest",
        "1L AS size",
        "amount AS total",
    )
    changed = True
    while changed:
        nodes, changed = materialize_with_metric(
            _propagate_totals(nodes), "totals", "any(unsettled)"
        )

    # Only cycle members are still reached, and repeated traversal has overcounted their sums.
    # Recompute them over all nodes that lead into the cycle, which is keyed by its smallest id.
    cycle_members = nodes.filter("is_reached").selectExpr(
        "id AS target", "lowest AS loop"
    )
    cycle_totals = aggregate_by_keys(
        nodes.join(cycle_members, "target"),
        ["loop"],
        "count(*) AS loop_size",
        "sum(amount) AS loop_total",
    ).withColumnRenamed("loop", "lowest")
    return nodes.join(cycle_totals, "lowest", "left").selectExpr(
        "id",
        "amount",
        "IF(is_reached, loop_size, size) AS size",
        "IF(is_reached, loop_total, total) AS total",
    )
