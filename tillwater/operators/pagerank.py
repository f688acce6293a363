"""Personalised PageRank on a bipartite graph, such as customers and the merchants that they pay.

The edges are by far the largest table, so they are shuffled only during setup: nodes get compact
numeric IDs, and the edges are cached once per direction, partitioned by source node. The edges of a
high-degree node are salted across several blocks, and the node's score is replicated to each block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwater.operators.joins import lookup_join
from tillwater.session import run_concurrently
from tillwater.sources.scratch import cached, materialize

EDGES_PER_BLOCK = 20_000
_MIN_PARTITION_EDGES = 50_000

_SCORE_COLUMNS = ("score", "next_score")


def bipartite_pagerank(
    edges: DataFrame,
    left_col: str,
    right_col: str,
    iterations: int,
    damping: float,
    block_edges: int = EDGES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``score`` of each left node and each right node after an even number of ``iterations``.

    ``edges`` has one row per node pair, with a ``weight`` and a ``seed``. A left node starts with its
    share of the seed total. In each iteration every node distributes its score in proportion to edge
    weight. Incoming scores are multiplied by ``damping``; the remaining mass restarts at the seeds.

    Scores only propagate between the two sides, so each pass over the edges runs in one direction and
    carries the scores of two successive iterations. This is half the work of updating both sides every time.
    """
    if iterations < 2 or iterations % 2:
        raise ValueError("The number of iterations must be even and at least 2.")
    edges = materialize(edges)
    edge_count, seed_total = edges.agg(count("*"), F.sum("seed")).first()
    seed_score = F.sum("seed") / (seed_total or 1)
    restart_score = seed_score * (1 - damping)
    block_count = ceil(count("*") / block_edges).alias("blocks")

    def propagate_scores(
        src_scores: DataFrame, outgoing_edges: DataFrame, base_score: Column
    ) -> DataFrame:
        replicated_scores = src_scores.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        transition_prob = col("weight") / col("degree")
        scores = [
            (base_score + damping * F.sum(transition_prob * col(name))).alias(name)
            for name in _SCORE_COLUMNS
        ]
        by_dst = outgoing_edges.join(replicated_scores, ["node", "block"]).groupBy(
            col("neighbour").alias("node")
        )
        return by_dst.agg(block_count, F.sum("weight").alias("degree"), *scores)

    left_nodes, right_nodes = (
        _assign_node_ids(edges, node_col, block_count)
        for node_col in (left_col, right_col)
    )
    indexed_edges = lookup_join(
        edges,
        left_nodes.select(left_col, struct("node", "blocks").alias("one")),
        [left_col],
        "inner",
    )
    indexed_edges = lookup_join(
        indexed_edges,
        right_nodes.select(right_col, struct("node", "blocks").alias("other")),
        [right_col],
        "inner",
    )
    indexed_edges = materialize(indexed_edges.drop(left_col, right_col))
    forward_edges = _prepare_outgoing_edges(indexed_edges, "one", "other", edge_count)
    reverse_edges = _prepare_outgoing_edges(indexed_edges, "other", "one", edge_count)

    with cached(forward_edges), cached(reverse_edges):
        # The optimizer only knows a cached table's partitioning once it has been computed.
        run_concurrently(edges.sparkSession, forward_edges.count, reverse_edges.count)
        initial_aggs = (
            F.sum("weight").alias("degree"),
            seed_score.alias("score"),
            restart_score.alias("next_score"),
        )
        left_scores = forward_edges.groupBy("node").agg(block_count, *initial_aggs)
        for _ in range(iterations // 2):
            right_scores = materialize(
                propagate_scores(left_scores, forward_edges, lit(0.0))
            )
            left_scores = propagate_scores(right_scores, reverse_edges, restart_score)
        left_scores = materialize(left_scores)
    return (
        left_nodes.join(left_scores, "node").select(left_col, "score"),
        right_nodes.join(right_scores, "node").select(
            right_col, col("next_score").alias("score")
        ),
    )


def _assign_node_ids(edges: DataFrame, node_col: str, block_count: Column) -> DataFrame:
    """Assign a ``node`` ID to each node on one side. Materializing keeps the IDs stable across task retries."""
    return materialize(
        edges.groupBy(node_col)
        .agg(block_count)
        .withColumn("node", monotonically_increasing_id())
    )


def _prepare_outgoing_edges(
    indexed_edges: DataFrame, src_col: str, dst_col: str, edge_count: int
) -> DataFrame:
    """Return the edges in one direction, partitioned and sorted for the join with the source nodes' scores."""
    neighbour = col(f"{dst_col}.node")
    block = pmod(xxhash64(neighbour), f"{src_col}.blocks")
    outgoing_edges = indexed_edges.select(
        f"{src_col}.node",
        block.alias("block"),
        neighbour.alias("neighbour"),
        "weight",
        "seed",
    )
    # Every pass runs one task per partition, so use fewer partitions for a small graph.
    max_partitions = int(
        indexed_edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(edge_count // _MIN_PARTITION_EDGES + 1, max_partitions)
    return outgoing_edges.repartition(
        num_partitions, "node", "block"
    ).sortWithinPartitions("node", "block")
