"""Connected components of a link table, by min-label stars and shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.session import materialize

# Tasks that the rows of one component are dealt over in joins.
SPREAD = 16


def spread_join(rows: DataFrame, named: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` left-joined to ``named`` on ``key``, which may be the same in most of the rows.

    The rows of one key go to ``SPREAD`` tasks by a hash of their column ``by``;
    ``named``, with one row per key, is repeated for each.
    """
    part = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    repeated = named.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("part", part).join(repeated, [key, "part"], "left").drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` holds ``(node, root)`` with ``root < node``; the result holds
    ``(node, component)`` for every node that is not the smallest of its
    component.  Every pass hangs a node's other roots under its smallest one and
    then replaces each root by that root's own smallest root, so path lengths
    halve and a few passes suffice.  All steps are aggregates and equi-joins
    (a component may hold most of the nodes, so its key is spread),
    and each pass is checkpointed to the shared folder.

    An empty table gives an empty result; repeated links count once.
    """
    links = materialize(links.distinct())
    while True:
        smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
        rehung = (
            links.join(smallest, "node")
            .where(F.col("root") != F.col("smallest"))
            .select(F.col("root").alias("node"), F.col("smallest").alias("root"), F.lit(True).alias("moved"))
        )
        stars = smallest.select("node", F.col("smallest").alias("root"), F.lit(False).alias("moved")).union(rehung)
        upward = stars.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        links = materialize(
            spread_join(stars, upward, "root", by="node")
            .select(
                "node",
                F.coalesce("above", "root").alias("root"),
                (F.col("moved") | F.col("above").isNotNull()).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        if links.where("moved").isEmpty():
            return links.select("node", F.col("root").alias("component"))
        links = links.select("node", "root")
