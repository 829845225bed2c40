"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.llm.hot_keys import with_group_totals
from arrbook.llm.steps import materialize_narrow


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edges`` has two id columns. Self-loops, duplicates and edges with a null endpoint are ignored. The edge count
    never grows, and each step is materialized to shared storage.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    materialize = partial(materialize_narrow, about_rows=edges.count())
    links = materialize(links.filter(F.col("node") != F.col("root")).distinct())
    for step in cycle([_large_star, _small_star]):
        if _is_star_forest(links):
            break
        links = materialize(step(links).distinct())
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    bidirectional_df = links.toDF("centre", "other").union(links.select("root", "node"))
    with_min_df = with_group_totals(
        bidirectional_df, "centre", "other", least=(F.min, F.least("centre", "other"))
    )
    return (
        with_min_df.filter(F.col("other") > F.col("centre"))
        .select("other", "least")
        .toDF("node", "root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_df = with_group_totals(links, "node", "root", least=(F.min, "root"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_df.select(source_node, "least").toDF("node", "root")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = links.select("node", F.lit(True).alias("points")).union(
        links.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).count() == 0
