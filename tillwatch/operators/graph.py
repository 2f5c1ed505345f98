"""Graph algorithms built on joins and aggregations, for graphs with heavily skewed node degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import attach
from tillwatch.operators.ordered import max_group_rows
from tillwatch.sources.scratch import materialize

_STEPS_PER_PLAN = 5
_EDGE_SHARDS_PER_TASK = 20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its component; roots have no row.

    `input_edges` has two node columns. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) flatten a chain of any length in a roughly
    logarithmic number of iterations, and never increase the edge count.
    """
    src, dst = input_edges.columns
    edges = materialize(
        _as_edges(input_edges, f"greatest({src}, {dst})", f"least({src}, {dst})")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, num_steps: int, restart_prob: float
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`) and personalised PageRank score (`value`).

    `edges` holds every distinct edge in both directions as `node` and `neighbour`. `seeds` assigns
    some nodes a `start` score. In each step, nodes split their score equally among their
    neighbours. A node's new score is `restart_prob` times its start score plus `1 - restart_prob`
    times the contributions it receives.
    """
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbours"))
    nodes = materialize(degrees.join(seeds, "node", "left").fillna({"start": 0.0}))

    # Shard each hub's edges to avoid join skew; only its score is replicated to every shard.
    shard_size = max(1, max_group_rows(edges.sparkSession) // _EDGE_SHARDS_PER_TASK)
    last_shard_expr = f"(neighbours - 1) DIV {shard_size}"
    hubs = nodes.filter(f"neighbours > {shard_size}").select("node", "neighbours")
    sharded_edges = materialize(
        attach(edges, hubs, ["node"]).selectExpr(
            "node",
            "neighbour",
            f"coalesce(pmod(xxhash64(neighbour), {last_shard_expr} + 1), 0) AS shard",
        )
    )

    restart_scores = nodes.selectExpr(
        "node", "neighbours", f"{restart_prob}D * start AS value"
    )
    scores = nodes.withColumnRenamed("start", "value")
    for step in range(num_steps):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = scores.selectExpr(
            "node",
            f"explode(sequence(0L, {last_shard_expr})) AS shard",
            "value / neighbours AS part",
        )
        incoming_scores = sharded_edges.join(
            contributions, ["node", "shard"]
        ).selectExpr(
            "neighbour AS node",
            "0L AS neighbours",
            f"{1 - restart_prob}D * part AS value",
        )
        scores = (
            restart_scores.unionByName(incoming_scores)
            .groupBy("node")
            .agg(F.max("neighbours").alias("neighbours"), F.sum("value").alias("value"))
        )
    return scores


def _as_edges(df: DataFrame, node_expr: str, root_expr: str) -> DataFrame:
    return (
        df.selectExpr(f"{node_expr} AS node", f"{root_expr} AS root")
        .filter("node != root")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return _as_edges(
        attach(edges, min_neighbours, ["root"]), "node", "coalesce(lowest, root)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return _as_edges(
        attach(edges, min_neighbours, ["node"]),
        "IF(root = lowest, node, root)",
        "lowest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
