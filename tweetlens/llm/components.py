"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tweetlens.llm.tables import staged


def _with_least(rows: DataFrame, node: str, other: str) -> DataFrame:
    """``rows``, a written table, with the smallest ``other`` of their ``node`` as ``least``.

    The minima are written as well. Spark then knows their size and broadcasts them when they
    are small. Otherwise it shuffles both sides anew, and can split the partitions of hubs.
    """
    return rows.join(staged(rows.groupBy(node).agg(F.min(other).alias("least")), "least"), node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``, any order) with the smallest
    node of its component: columns ``node`` and ``component``.

    Alternates two steps until nothing changes. In the first, every node hands its larger
    neighbours over to its smallest neighbour; in the second, its smaller ones. Both keep
    components intact and end in stars. A node's neighbours are never gathered: only their
    minimum is aggregated, so a hub costs no memory. Each round is written to the shared
    work folder. Null ends and loops are ignored; an empty table gives an empty one.
    """
    links = (
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and high > low").distinct()
    )
    links, before = staged(links, "links"), None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        handed = staged(
            _with_least(both, "node", "other").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct(), "handed")
        links = staged(
            _with_least(handed, "high", "low")
            .select(F.explode(F.array(
                F.struct("high", F.col("least").alias("low")),
                F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            )).alias("link")).select("link.*").where("high > low").distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low"), F.col("low")).distinct())
