"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and
beyond" (2014). The edge count never grows, and neighbourhoods are aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import skew_join_aggregate
from landfall.workspace import SaveFn


def find_connected_components(edges_df: DataFrame, save: SaveFn) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``parent``, omitting the smallest itself.
    ``edges_df`` must have two integer columns. Each iteration is checkpointed with ``save``.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        edges_df = save(edges_df.filter("node > parent").distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return skew_join_aggregate(edges_df, grandparents_df, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    reparented_node = F.when(
        F.col("parent") == F.col("least"), F.col("node")
    ).otherwise(F.col("parent"))
    return skew_join_aggregate(edges_df, _min_parents(edges_df), "node").select(
        reparented_node.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a parent has no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees_df.filter("side = 0 and links > 1").count() == 0
