"""Connected components of a link table, and the lineage cut that iterations need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.session import work_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_path(df.sparkSession, "lineage"))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links(src, dst)``: (node, component), the component's smallest node.

    Alternates two steps until nothing changes. The first ties each node's larger neighbours to the
    smallest node it sees, the second does the same for its smaller ones. Chains halve with every
    round, so the rounds grow with the logarithm of the longest chain. Each step is a grouped minimum
    and a join, so a node with very many links is split like any skewed join key. Links from a node to
    itself, repeated links and links with a null end add nothing.
    """
    edges = links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    edges = cut_lineage(edges.where("src is not null and dst is not null and a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seen = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(seen, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.unionByName(low.withColumnRenamed("low", "b")).distinct())
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        now = tuple(edges.agg(F.count("*"), digest).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
