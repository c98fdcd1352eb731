"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``, longs).

    Each pass gives every node its least neighbour as parent, follows parents
    to their roots, and contracts the graph to the links between roots.  At
    least half of the linked nodes go with every pass, and what is left is
    written, so lineage stays short.
    """
    links = written(links.select("a", "b").where("a != b").distinct(), "links")
    mapping = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "parents")
        while True:
            above = parents.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            higher = written(parents.join(above, "root").select("node", F.col("higher").alias("root"), (F.col("higher") != F.col("root")).alias("moved")), "roots")
            parents = higher.select("node", "root")
            if higher.where("moved").isEmpty():
                break
        roots = parents.select(F.col("node").alias("component"), F.col("root"))
        mapping = parents.withColumnRenamed("root", "component") if mapping is None else \
            mapping.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        root_a, root_b = (parents.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = written(links.join(root_a, "a").join(root_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
                        .where("a != b").distinct(), "links")
        mapping = written(mapping, "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if mapping is None else mapping
