"""Graph reachability for nodes linked through shared groups.

A graph is given as ``memberships``: distinct (``node``, ``link``) rows. Nodes that share a link are
neighbours, but the pairs are never enumerated. Every iteration is materialized to shared storage,
which truncates the lineage and limits recomputation after an executor failure to the current step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillwater.operators.joins import lookup_join
from tillwater.session import settings
from tillwater.sources.scratch import materialize, create_scratch_folder, workspace

_MIN_PARTITION_ROWS = 50_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, the smallest node ID it can reach.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves the length of a chain.
    """
    min_nodes = memberships.groupBy("link").agg(F.min("node").alias("low"))
    edges = lookup_join(memberships, min_nodes, ["link"], "inner").select(
        col("node").alias("high"), "low"
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, hops_per_write: int = 5
) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its nearest ``source`` and the distance in ``hops``.

    Ties are broken by the smallest source ID. This is a multi-source breadth-first search that
    advances several hops per iteration and then removes the visited nodes from the graph.
    """
    spark = memberships.sparkSession
    hops = col("hops")
    frontier = sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    initial_frontier = frontier
    reader = spark.read.schema(frontier.schema)
    scratch_dir = create_scratch_folder(spark)
    with workspace(spark) as materializer:
        for depth in count(0, hops_per_write):
            output_path = f"{scratch_dir}/beyond-{depth}"
            with settings(spark, _static_plan_settings(memberships)):
                _expand_frontier(memberships, frontier, hops_per_write).filter(
                    hops > depth
                ).write.parquet(output_path)
            discovered = reader.parquet(output_path)
            visited = frontier.union(discovered).filter(hops < depth + hops_per_write)
            frontier = discovered.filter(hops == depth + hops_per_write)
            if frontier.isEmpty():
                return initial_frontier.union(reader.parquet(f"{scratch_dir}/beyond-*"))
            memberships = materializer(
                lookup_join(memberships, visited.select("node"), ["node"], "anti")
            )


def _expand_frontier(
    memberships: DataFrame, frontier: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nearest source for each node within ``max_hops`` of the frontier.

    Each step references the previous one only once, so the plan grows linearly and all steps reuse the
    membership shuffles. To allow this, each node carries its label forward through a zero-cost self-loop.
    """
    is_self_loop = col("is_own")
    link_key = struct(
        when(~is_self_loop, col("link")).alias("link"),
        when(is_self_loop, col("node")).alias("owner"),
    )
    links = memberships.withColumn("is_own", explode(lit([False, True]))).select(
        "node", link_key.alias("way")
    )
    next_label = col("label").withField(
        "hops", col("label.hops") + isnull("way.owner").cast("int")
    )
    labels = frontier.select("node", struct("hops", "source").alias("label"))
    min_label = F.min("label").alias("label")
    for _ in range(max_hops):
        link_labels = (
            links.join(labels, "node")
            .groupBy("way")
            .agg(min_label)
            .withColumn("label", next_label)
        )
        labels = links.join(link_labels, "way").groupBy("node").agg(min_label)
    return labels.select("node", "label.*")


def _static_plan_settings(memberships: DataFrame) -> dict[str, object]:
    """Return Spark settings sized for the materialized memberships.

    AQE is disabled because replanning after each stage would cost more than a hop.
    """
    max_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(memberships.count() // _MIN_PARTITION_ROWS + 1, max_partitions)
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": num_partitions,
    }


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with the minimum of that node and its neighbours."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, parents, ["low"]).select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    edges_with_parent = lookup_join(edges, parents, ["high"], "inner")
    return edges_with_parent.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
