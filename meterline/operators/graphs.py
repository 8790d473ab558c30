"""Graph algorithms as iterative joins. The number of iterations is logarithmic in the depth.

Each iteration is materialized to the shared folder, replacing the previous one. None holds more
than one row per node or edge, so a deep or wide tree never expands into its transitive closure.
As path lengths double, more and more nodes point to the same few ancestors, so each iteration
detects these hot keys again and spreads their descendants across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.busy_keys import BusyKeys
from meterline.operators.frames import join_skewed_aggregate
from meterline.sources.folders import materialize, scratch_scope, supersede


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` from every `node` to its root, summing `weight` along the path.

    Returns `node` and its `state`: `connected` if it reaches a node without a parent, `orphaned` if
    it reaches a parent missing from `nodes`, otherwise `loop`. Connected nodes also get their
    `root`, the number of `hops` to it and the `weight` of the path, including both endpoints.

    Uses pointer jumping: each node doubles its known path by appending that of the next node.
    """
    is_unresolved = F.col("next").isNotNull()
    paths = materialize(
        nodes.select(
            "node",
            F.col("parent").alias("next"),
            F.col("node").alias("top"),
            F.lit(0).alias("hops"),
            F.col("weight").cast("bigint").alias("weight"),
        )
    )
    # Each iteration resolves at least one node, unless all remaining nodes lead into cycles.
    previous_count = None
    while (unresolved_count := paths.where(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        paths = supersede(paths, _double_path_lengths(paths, unresolved_count))
        previous_count = unresolved_count
    state = (
        F.when(is_unresolved, "loop")
        .when(F.col("top").isNull(), "orphaned")
        .otherwise("connected")
    )
    root_path = F.when(
        ~is_unresolved, F.struct(F.col("top").alias("root"), "hops", "weight")
    )
    traced = paths.select("node", state.alias("state"), root_path.alias("found"))
    return traced.select("node", "state", "found.*")


def _double_path_lengths(paths: DataFrame, unresolved_count: int) -> DataFrame:
    unresolved = paths.where(F.col("next").isNotNull())
    next_segments = paths.select(
        F.col("node").alias("next"), F.struct("*").alias("beyond")
    )
    hot_keys = BusyKeys.among(unresolved, "next", unresolved_count)
    extended = hot_keys.join(
        unresolved, next_segments, ["next"], F.col("node"), "left"
    ).select(
        "node",
        "beyond.next",
        "beyond.top",
        (F.col("hops") + 1 + F.col("beyond.hops")).alias("hops"),
        (F.col("weight") + F.col("beyond.weight")).alias("weight"),
    )
    return paths.where(F.col("next").isNull()).union(extended)


def compute_subtree_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum `value_cols` over each `node` and its descendants via `parent`, counting each once.

    After k iterations a node holds the sums of everything fewer than 2**k hops below it, and sends
    them to its ancestor 2**k hops up. Nodes on a cycle never stop receiving, which is how they are
    detected. They get the total of all nodes that lead into their cycle instead.
    """
    state = materialize(
        nodes.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.col("node").alias("least"),
            *value_cols,
        )
    )
    node_count = state.count()
    previous_receiver_count = None
    while True:
        state = supersede(state, _double_subtree_depth(state, node_count, value_cols))
        receivers = state.where("received")
        receiver_count, relabelled_count = receivers.agg(
            F.count("*"), F.count_if("renamed")
        ).first()
        if receiver_count == 0 or (
            receiver_count == previous_receiver_count and relabelled_count == 0
        ):
            break
        previous_receiver_count = receiver_count
    # Each cycle is now labelled with its minimum node, and every remaining ancestor is on a cycle.
    cycle_nodes = state.where("received").select("node", F.col("least").alias("loop"))
    cycle_totals = (
        state.select("node", "ancestor")
        .join(cycle_nodes.withColumnRenamed("node", "ancestor"), "ancestor")
        .join(nodes, "node")
        .groupBy("loop")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    cycle_node_totals = cycle_nodes.join(cycle_totals, "loop").select(
        "node", *value_cols
    )
    return (
        state.where(~F.col("received"))
        .select("node", *value_cols)
        .union(cycle_node_totals)
    )


def _double_subtree_depth(
    state: DataFrame, size: int, value_cols: Sequence[str]
) -> DataFrame:
    # Sums on a cycle keep doubling and may overflow, but they are never used.
    sums = (
        F.try_add(name, F.zeroifnull(F.col("below")[name])).alias(name)
        for name in value_cols
    )
    descendant_sums = state.groupBy(F.col("ancestor").alias("node")).agg(
        F.struct(*(F.try_sum(name).alias(name) for name in value_cols)).alias("below")
    )
    ancestors = state.select(
        F.col("node").alias("looked_up"), F.struct("ancestor", "least").alias("above")
    )
    # A node without an ancestor joins to itself, which is a no-op and avoids a hot null key.
    lookups = state.withColumn("looked_up", F.coalesce("ancestor", "node"))
    hot_keys = BusyKeys.among(lookups, "looked_up", size)
    lookups = lookups.join(descendant_sums, "node", "left")
    return hot_keys.join(
        lookups, ancestors, ["looked_up"], F.col("node"), "left"
    ).select(
        "node",
        "above.ancestor",
        F.least("least", "above.least").alias("least"),
        *sums,
        F.col("below").isNotNull().alias("received"),
        (F.col("above.least") < F.col("least")).alias("renamed"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node of their `component`, omitting the minimum nodes.

    `edges` has the columns `a` and `b`. This is the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = materialize(links.where(F.col("high") != F.col("low")).distinct())
    while edge_count := _count_edges_unless_converged(links):
        with scratch_scope() as scratch:
            links = scratch.keep(
                supersede(links, _small_star(_large_star(links, edge_count)))
            )
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame, size: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        _get_min_neighbours(links).withColumnRenamed("high", "low")
    )
    joined = BusyKeys.among(links, "low", size).join(
        links, min_neighbours, ["low"], F.col("high"), "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_skewed_aggregate(links, _get_min_neighbours(links), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _count_edges_unless_converged(links: DataFrame) -> int:
    """Return the edge count, or 0 once every node with a smaller neighbour has degree 1."""
    endpoints = links.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    is_unconverged = (F.col("end") == 0) & (F.col("links") > 1)
    any_unconverged, degree_sum = degrees.agg(
        F.bool_or(is_unconverged), F.sum("links")
    ).first()
    return degree_sum // 2 if any_unconverged else 0
