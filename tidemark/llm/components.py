"""Connected groups in a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def connected(members: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` reaches through shared buckets.

    ``members`` has a row for each ``node`` in a ``bucket``. Every round takes the
    smallest root of a node's buckets and then that root's own root, which halves
    long chains. Rounds are written to shared storage, so none repeats another.
    """
    members = staged(members.select("node", "bucket").distinct(), "members")
    roots = staged(members.groupBy("node").agg(F.min("node").alias("root")), "roots")
    while True:
        least = members.join(roots, "node").groupBy("bucket").agg(F.min("root").alias("root"))
        reached = members.join(least, "bucket").groupBy("node").agg(F.min("root").alias("root"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        before = roots.select("node", F.col("root").alias("before"))
        roots = staged(
            reached.join(further, "root", "left").join(before, "node").select(
                "node", F.least("root", "next").alias("root"), (F.least("root", "next") != F.col("before")).alias("moved")
            ),
            "roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")
