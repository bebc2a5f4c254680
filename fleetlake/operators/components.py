"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the least node reachable) for every linked node.

    ``links`` has two columns with the ends of each link, of one orderable type; repeated links,
    loops and null ends change nothing. Every node keeps pointers to smaller nodes. A round sends a
    node's further pointers to its least one and then replaces every pointer by what it points to,
    which halves the way to the least node, so a chain of n nodes takes about log2(n) rounds. It
    ends when nothing changes. Rounds are cut by reliable checkpoints.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    up = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up"))
    up = up.distinct().checkpoint()
    before = None
    while (state := _state(up)) != before:
        before = state
        least = up.groupBy("node").agg(F.min("up").alias("least"))
        ends = F.array(
            F.struct("node", F.col("least").alias("up")),
            F.struct(F.col("up").alias("node"), F.col("least").alias("up")),
        )
        hooked = up.join(least, "node").select(F.inline(ends)).where("node != up").distinct()
        above = hooked.groupBy(F.col("node").alias("up")).agg(F.min("up").alias("top"))
        up = hooked.join(above, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
        up = up.distinct().checkpoint()
    roots = up.select(F.col("up").alias("node"), F.col("up").alias("component")).distinct()
    return up.select("node", F.col("up").alias("component")).unionByName(roots)


def _state(up: DataFrame) -> tuple:
    """Number and checksum of the pointers."""
    mark = F.xxhash64("node", "up").cast("decimal(38,0)")
    return tuple(up.agg(F.count("*"), F.sum(mark)).first())
