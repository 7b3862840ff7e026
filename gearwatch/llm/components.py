"""Connected components of links held in a table, without bringing them to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b); a component is named by its smallest node.

    Each pass gives a node the smallest name among its neighbours' and then
    follows that name's own name, so long chains need few passes.  Passes are
    written to the checkpoint folder and survive lost executors.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        offers = both.join(names, both["b"] == names["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        nearer = names.join(offers, "node").select("node", F.least("component", "offer").alias("next"), F.col("component").alias("old"))
        jumped = nearer.join(names.select(F.col("node").alias("next"), F.col("component").alias("further")), "next", "left")
        after = jumped.select("node", F.least("next", F.coalesce("further", "next")).alias("component"), "old").checkpoint()
        names = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return names
