"""Test the graph operators against pure-Python reference implementations."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.operators import graphs
from meterline.operators.busy_keys import SLICE_ROWS_SETTING
from meterline.operators.graphs import (
    connected_components,
    compute_subtree_totals,
    trace_to_roots,
)
from meterline.sources.folders import supersede
from tests.rows import collect_tuples


def random_topology(seed):
    rng = Random(seed)
    return {node: rng.choice([None, -7, *range(60)]) for node in range(60)}


TOPOLOGIES = {
    "deep chain": {0: None} | {node: node - 1 for node in range(1, 130)},
    "hub": {0: None} | dict.fromkeys(range(1, 100), 0),
    "loops of every length to nine": {
        10 * size + offset: 10 * size + (offset + 1) % size
        for size in range(1, 10)
        for offset in range(size)
    },
    "long tail of small ids into a loop": {node: node + 1 for node in range(40)}
    | {40: 35},
    "orphaned chain": {node: node + 1 for node in range(17)},
    **{f"random {seed}": random_topology(seed) for seed in range(3)},
}


def trace_ancestors(topology, node):
    """Return the distinct nodes from `node` upward and the ID at which traversal stops."""
    path = []
    while node in topology and node not in path:
        path.append(node)
        node = topology[node]
    return path, node


def as_nodes(spark, topology):
    columns = {
        "node": [*topology],
        "parent": [*topology.values()],
        "weight": [n * n for n in topology],
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("name", TOPOLOGIES)
def test_paths_to_roots(spark, side_by_side, name):
    def check(name):
        expected = []
        for node in sorted(TOPOLOGIES[name]):
            path, stop_id = trace_ancestors(TOPOLOGIES[name], node)
            if stop_id is None:
                weight = sum(n * n for n in path)
                expected.append((node, "connected", path[-1], len(path) - 1, weight))
            else:
                expected.append(
                    (node, "loop" if stop_id in path else "orphaned", None, None, None)
                )
        paths_df = trace_to_roots(as_nodes(spark, TOPOLOGIES[name]))
        assert (
            collect_tuples(paths_df, "node", "state", "root", "hops", "weight")
            == expected
        )

    side_by_side(check)


@pytest.mark.parametrize("name", TOPOLOGIES)
def test_subtree_totals(spark, side_by_side, name):
    def check(name):
        expected = Counter()
        for node in TOPOLOGIES[name]:
            expected.update(
                dict.fromkeys(trace_ancestors(TOPOLOGIES[name], node)[0], node * node)
            )
        totals_df = compute_subtree_totals(
            as_nodes(spark, TOPOLOGIES[name]), ["weight"]
        )
        assert collect_tuples(totals_df, "node", "weight") == sorted(expected.items())

    side_by_side(check)


def test_hub_descendants_are_split_across_partitions_without_aqe(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "20")
    leaves, max_partition_sizes = range(1, 1201), []

    def supersede_spy(table, df):
        rows = df.withColumn("task", F.spark_partition_id()).collect()
        max_partition_sizes.append(max(Counter(row.task for row in rows).values()))
        return supersede(table, df)

    monkeypatch.setattr(graphs, "supersede", supersede_spy)
    nodes_df = as_nodes(session, {0: None} | dict.fromkeys(leaves, 0))
    paths = collect_tuples(trace_to_roots(nodes_df), "node", "root", "hops", "weight")
    assert paths == [(0, 0, 0, 0), *((leaf, 0, 1, leaf * leaf) for leaf in leaves)]
    totals = collect_tuples(
        compute_subtree_totals(nodes_df, ["weight"]), "node", "weight"
    )
    assert totals == [
        (0, sum(n * n for n in leaves)),
        *((leaf, leaf * leaf) for leaf in leaves),
    ]
    assert max(max_partition_sizes) < len(leaves) / 2


def test_connected_components_with_salted_hub_keys(strained):
    edges = [(0, 1), (1, 2), *((2, leaf) for leaf in range(3, 200)), (300, 301)]
    result_df = connected_components(
        strained.createDataFrame(pa.table([*zip(*edges)], ["a", "b"]))
    )
    assert collect_tuples(result_df, "node", "component") == [
        *((n, 0) for n in range(1, 200)),
        (301, 300),
    ]


def test_connected_components(spark):
    rng = Random(0)
    shuffled_path = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [*zip(shuffled_path, shuffled_path[1:]), (500, 500), *edges[:20]]
    edges += [(2000, leaf) for leaf in range(1900, 2100)]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        new_label, old_label = sorted((labels[a], labels[b]))
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }
    table = pa.table([*zip(*edges)], names=["a", "b"])
    result_df = connected_components(spark.createDataFrame(table))
    expected = sorted((node, label) for node, label in labels.items() if node != label)
    assert collect_tuples(result_df, "node", "component") == expected
