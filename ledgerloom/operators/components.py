"""Connected components of a graph given as an edge list.

Every edge points from its larger node to its smaller one. Following Kiveris et al., "Connected components in
MapReduce and beyond" (2014), two contraction steps alternate until each component is a star centred on its
minimum node. Each step is one aggregation and one join, and never increases the edge count. A long path converges
in a logarithmic number of iterations, and no component or neighbourhood is ever collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from ledgerloom.operators.skew import lookup
from ledgerloom.scratch import materialize, materialized


def with_components(nodes_df: DataFrame, node_col: str, links: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the minimum node reachable from each node, including itself.

    ``links`` is a two-column edge list of ``node_col`` values. Edge direction and duplicate edges are ignored.
    """
    labelled_df = lookup(
        nodes_df, _contract_to_stars(links).toDF(node_col, "component"), node_col
    )
    return labelled_df.select(
        *nodes_df.columns, coalesce("component", node_col).alias("component")
    )


def with_component_aggregates(
    labelled_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Replace the ``component`` column from ``with_components`` with aggregates over each node's component."""
    labelled_df = materialize(labelled_df, "components")
    summary_df = labelled_df.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(labelled_df, summary_df, "component", "inner").drop("component")


@materialized("stars")
def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Return one edge from each non-minimum node to the minimum node of its component."""
    directed_df = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    links = materialize(directed_df.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(
            _link_to_min_neighbour(_shortcut_parents(links)).distinct(), "links"
        )
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints_df = links.select(
        posexplode(array("low", "high")).alias("starts", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("starts").alias("starts"), count("*").alias("links")
    )
    return degrees_df.filter("starts = 1 AND links > 1").count() == 0


def _find_min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _shortcut_parents(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    return lookup(links, _find_min_neighbours(links, "low"), "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _link_to_min_neighbour(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined_df = lookup(links, _find_min_neighbours(links, "high"), "high", "inner")
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")
