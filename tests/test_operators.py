"""Tests comparing the graph and ranking operators with brute-force implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightbook.operators.components import connected_components
from flightbook.operators.forest import aggregate_descendants, find_roots
from flightbook.operators.ranking import with_rank_and_total
from flightbook.session import session_setting
from flightbook.sources.tables import create_literal_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def parents():
    """Return a child-to-parent mapping with randomly ordered node IDs.

    Includes a deep chain, a long cycle, a high-degree node and random edges, some to unknown IDs.
    """
    rng = random.Random(5)
    node_ids = [f"n{number}" for number in rng.sample(range(1000), 410)]
    edges = {n: max(n - 1, 0) for n in range(80)}
    edges |= {n: 80 + (n - 79) % 70 for n in range(80, 150)}
    edges |= dict.fromkeys(range(150, 280), 40)
    for n in range(280, 398):
        edges[n] = rng.choice([n, *rng.sample(range(100, 410), 9)])
    edges |= {398: 399, 399: 398}
    return {node_ids[child]: node_ids[parent] for child, parent in edges.items()}


def get_ancestor_path(node, parents):
    """Return the path from `node` through its ancestors, and the first unknown or revisited ID."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def test_find_roots(spark, parents):
    expected = []
    for node in parents:
        path, terminal_id = get_ancestor_path(node, parents)
        if terminal_id == path[-1]:
            expected.append((node, "rooted", terminal_id, len(path) - 1))
        else:
            expected.append(
                (node, "loop" if terminal_id in parents else "dangling", None, None)
            )
    edges_df = create_literal_table(
        spark, list(parents.items()), "id string, parent string"
    )
    assert {row[1] for row in expected} == {"rooted", "loop", "dangling"}
    assert collect_sorted_rows(find_roots(edges_df)) == sorted(expected)


def test_aggregate_descendants(spark, parents):
    amounts = {node: int(node[1:]) - 300 for node in parents}
    sizes, totals = Counter(), Counter()
    for node in parents:
        for ancestor in get_ancestor_path(node, parents)[0]:
            sizes[ancestor] += 1
            totals[ancestor] += amounts[node]
    nodes = [(node, parent, amounts[node]) for node, parent in parents.items()]
    edges_df = create_literal_table(
        spark, nodes, "id string, parent string, amount long"
    )
    result_df = aggregate_descendants(edges_df)
    assert collect_sorted_rows(result_df) == sorted(
        (n, amounts[n], sizes[n], totals[n]) for n in parents
    )


def test_connected_components(spark, parents):
    edges = [
        *parents.items(),
        *zip(list(parents)[300:320], list(parents)[340:360], strict=True),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = connected_components(
        create_literal_table(spark, edges, "a string, b string")
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_ranks_are_consecutive_when_group_spans_partitions(spark):
    rng = random.Random(2)
    teams = ["hot", "hot", "a", None]
    rows = [(rng.choice(teams), rng.randrange(5), n) for n in range(600)]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        groups[row[0]].append(row)
    expected = {
        (*row, rank, sum(member[1] for member in group))
        for group in groups.values()
        for rank, row in enumerate(group, 1)
    }
    df = create_literal_table(spark, rows, "team string, score int, n int")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ranked_df = with_rank_and_total(
            df, ["team"], [F.desc("score"), F.asc("n")], "score"
        )
    assert len(ranked_df.inputFiles()) > 4
    assert set(collect_sorted_rows(ranked_df)) == expected
