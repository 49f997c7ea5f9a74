"""Graph algorithms built on joins and aggregations, checkpointed after each iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from docketlake.operators.joins import lookup_join, salted_join, salts_per_key
from docketlake.operators.ordering import first_per_key
from docketlake.workspace import make_unique_location, checkpoint_to_parquet

# Shortcuts on a cycle would double indefinitely; no shortcut needs to exceed this length.
_MAX_SHORTCUT_LENGTH = 2**32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (a, b) to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Alternates large-star and small-star steps
    (Kiveris et al., 'Connected Components in MapReduce and Beyond'). The edge count never grows,
    and the number of iterations scales with the logarithm of component size, not with diameter.
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current_edges = checkpoint_to_parquet(
        oriented_edges.filter(high != low).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        large_star = _with_min_lower_neighbour(current_edges, "low").withColumn(
            "low", coalesce(lowest, low)
        )
        current_edges = checkpoint_to_parquet(large_star.select(high, low), "links")
        small_star = _with_min_lower_neighbour(current_edges, "high").select(
            when(low == lowest, high).otherwise(low).alias("high"), lowest.alias("low")
        )
        current_edges = checkpoint_to_parquet(small_star.distinct(), "links")
    return current_edges.select(high.alias("node"), low.alias("component"))


def _with_min_lower_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of each edge's ``endpoint_col`` node."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", endpoint_col)
    )
    return lookup_join(edges, min_neighbours, [endpoint_col], spread_by=["high", "low"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    degrees = (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), count("*").alias("degree"))
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute shortest paths from ``sources`` (node, source) over undirected edges (a, b, length).

    Returns each reachable ``node`` with its ``distance`` and nearest ``source``, breaking ties by
    lowest source. Each iteration writes only the nodes that improved, and only those propagate
    their distance. Edges of high-degree nodes are salted across tasks. Shortcuts along unbranched
    chains double in length between iterations, so a chain of n edges takes about log n iterations
    instead of n.
    """
    spark = edges.sparkSession
    order_by = ["distance", "source"]
    paths = shortcuts = checkpoint_to_parquet(_to_directed_paths(edges), "arcs")
    n_salts = salts_per_key(paths, ["tail"])
    initial_distances = sources.select(
        "node", lit(0).cast("bigint").alias("distance"), "source"
    )
    updates = first_per_key(initial_distances, ["node"], order_by)
    checkpoint_dirs = []
    while True:
        checkpoint_dirs.append(make_unique_location(spark, "reach"))
        updates.write.parquet(checkpoint_dirs[-1])
        reader = spark.read.schema(updates.schema)
        frontier = reader.parquet(checkpoint_dirs[-1])
        visited = reader.parquet(*checkpoint_dirs)
        if frontier.isEmpty():
            return first_per_key(visited, ["node"], order_by)
        known_distances = visited.select(
            col("node").alias("known"), struct(*order_by).alias("best")
        )
        is_not_improved = (col("node") == col("known")) & (
            col("best") <= struct(*order_by)
        )
        best_candidates = first_per_key(
            propagate_distances(frontier, paths, n_salts), ["node"], order_by
        )
        updates = best_candidates.join(known_distances, is_not_improved, "left_anti")
        if not shortcuts.isEmpty():
            shortcuts = checkpoint_to_parquet(_double_paths(shortcuts), "shortcuts")
            paths = paths.unionByName(shortcuts)


def propagate_distances(
    frontier: DataFrame, paths: DataFrame, n_salts: Column | None
) -> DataFrame:
    """Return a candidate distance and source for the head of each path from a ``frontier`` node."""
    tail_distances = frontier.withColumnRenamed("node", "tail")
    return salted_join(
        paths, tail_distances, ["tail"], ["head"], "inner", n_salts
    ).select(
        col("head").alias("node"),
        (col("distance") + col("length")).alias("distance"),
        "source",
    )


def _to_directed_paths(edges: DataFrame) -> DataFrame:
    """Convert each edge to a path in each direction: ``tail``, ``via``, ``head`` and ``length``.

    ``via`` is the first hop. If the head has exactly one other neighbour, ``onward`` holds that
    next hop.
    """
    directions = array(
        struct(col("a").alias("tail"), col("b").alias("head")),
        struct(col("b").alias("tail"), col("a").alias("head")),
    )
    directed_edges = checkpoint_to_parquet(
        edges.select(inline(directions), "length")
        .groupBy("tail", "head")
        .agg(F.min("length").cast("bigint").alias("length")),
        "arcs",
    )
    degree_two_nodes = (
        directed_edges.groupBy("head")
        .agg(
            F.min("tail").alias("one"),
            F.max("tail").alias("other"),
            count("length").alias("n"),
        )
        .filter("n = 2")
    )
    next_hop = when(col("tail") == col("one"), col("other")).otherwise(col("one"))
    return lookup_join(
        directed_edges, degree_two_nodes, ["head"], spread_by=["tail"]
    ).select(
        "tail", col("head").alias("via"), "head", "length", next_hop.alias("onward")
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path that has an ``onward`` hop with the unique path starting with that hop."""
    prefixes = paths.select(
        "tail",
        "via",
        col("length").alias("first_length"),
        col("head").alias("joint"),
        col("onward").alias("step"),
    )
    suffixes = paths.withColumnsRenamed({"tail": "joint", "via": "step"})
    return (
        prefixes.join(suffixes, ["joint", "step"])
        .withColumn("length", col("first_length") + col("length"))
        .filter(col("length") <= _MAX_SHORTCUT_LENGTH)
        .select(paths.columns)
    )
