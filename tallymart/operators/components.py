"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in a
polylogarithmic number of iterations regardless of graph diameter. It never increases the edge count or collects a
node's neighbours in one place, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallymart.operators.frames import coalesce_by_row_count
from tallymart.operators.joins import lookup_join
from tallymart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum id connected to it.

    Component roots and isolated nodes are omitted from the result; their component id is their own id.
    """
    endpoints = greatest(*edges.columns).alias("child"), least(*edges.columns).alias(
        "parent"
    )
    links = materialize(
        edges.select(*endpoints).where(col("child") != col("parent")).distinct()
    )
    max_links = links.count()
    while not _is_star_forest(links := coalesce_by_row_count(links, max_links)):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Attach each node's children to its minimum parent."""
    grandparents = _get_min_parents(links).withColumnRenamed("child", "parent")
    return lookup_join(links, grandparents, "parent").select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    with_min_parent = lookup_join(links, _get_min_parents(links), "child")
    return with_min_parent.select(
        new_child.alias("child"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one link."""
    nodes = links.unpivot([], ["child", "parent"], "role", "node").groupBy("node")
    node_status = nodes.agg(
        ((count("*") > 1) & bool_or(col("role") == "child")).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
