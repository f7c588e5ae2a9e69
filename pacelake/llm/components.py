"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.llm.tasks import get_shuffle_partitions, stored


def salt_column(df: DataFrame, *columns: Column | str) -> Column:
    """Return a salt that spreads a key's rows across all shuffle partitions, provided they differ in `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(df)))


def with_min_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add a `least` column with the minimum `value_col` per key.

    Salting limits skew: a task processes only its salted subset of a key's rows, or one aggregated row per salt.
    """
    salted_df = df.withColumn("share", salt_column(df, *df.columns))
    partial_min_df = salted_df.groupBy(key_col, "share").agg(
        F.min(value_col).alias("least")
    )
    key_min_df = partial_min_df.withColumn(
        "least", F.min("least").over(Window.partitionBy(key_col))
    )
    return salted_df.join(key_min_df, [key_col, "share"]).drop("share")


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in an edge list to its `root`, the smallest node in its component. Roots are omitted.

    The edge count never grows, and the number of iterations is roughly logarithmic in the longest path length.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).where("node != root")
    edges_df = stored(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours_df = with_min_per_key(
        _symmetrize_edges(edges_df), "centre", "neighbour"
    ).where("neighbour > centre")
    return larger_neighbours_df.selectExpr(
        "neighbour AS node", "least(least, centre) AS root"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours_df = with_min_per_key(edges_df, "node", "root")
    return smaller_neighbours_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return node_stats_df.where("degree > 1 AND least < centre").isEmpty()
