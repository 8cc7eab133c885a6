"""Connected components of an undirected graph, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprobe.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; ``component`` is the smallest node reachable.

    ``edges`` has two columns of one sortable type; direction, repeats and links of a node to
    itself do not matter, and links with a NULL end are ignored.  Nodes without a link to another
    node are absent.

    Each round links every node's larger neighbours to its smallest one, then every node's
    smaller neighbours likewise, until nothing changes and each component is a star around its
    smallest node.  The distance to that node shrinks by a constant factor per round, so a chain of a million
    nodes needs about as many rounds as its length has digits.  Smallest neighbours are checkpointed
    before they are joined, which leaves the join free to split the links of a hub over many tasks.
    """
    a, b = edges.columns
    links = checkpointed(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = checkpointed(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        larger = checkpointed(
            both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = checkpointed(larger.groupBy("u").agg(F.min("v").alias("m")))
        smaller = larger.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
    centres = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.withColumn("component", F.col("node"))
    )
