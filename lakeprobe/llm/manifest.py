"""A Merkle manifest of a corpus: one root for all documents, and a proof for each of them.

The leaves of every source form a tree of their own, and the subroots of the sources form the tree above.  Digests are lower-case hex SHA-256.
On every level, a run of ``fanout`` consecutive nodes has one parent, the digest of the run's digests.  A level is one equi-join of
the nodes with themselves: each node computes the places of its siblings (by exclusive or in a binary tree, by slot offsets otherwise)
and meets them there; the nodes in slot zero then give the parents.  Proofs are put together from the top down, so that all nodes of a
run share the path above them.  No step gathers a source in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprobe.llm.common import written

FANOUT = 16
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PATH = "array<struct<left:binary,right:binary>>"


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _digest(text: Column) -> Column:
    """SHA-256 as 32 bytes; they take half the room of the hex text that is hashed on the next level."""
    return F.unhex(F.sha2(text, 256))


def leaf_text(columns: Sequence[Column]) -> Column:
    """What a leaf hashes: each value as its length in bytes, a colon and the value, or ``-`` for NULL, so that no two rows read alike."""
    values = [c.cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def numbered(rows: DataFrame, order: list[str], group: str, name: str) -> DataFrame:
    """``rows`` with ``tree``, the place of the group among all groups, ``i``, the row's place in its group, and ``n``, the group's rows.

    All places count from 0 in ascending order, NULL first.  Rows are sorted by ranges, and only the number of rows per range and group is
    added up, so a group of any size is spread over many tasks.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = written(placed.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), name)
    ranges = placed.groupBy("part", group).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    within = Window.partitionBy(group)
    before = F.sum("rows").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = written(ranges.select("part", group, "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(within).alias("n")), f"{name}-ranges")
    # Groups are numbered the same way: by their place in their range, and the groups in the ranges before.
    groups = ranges.where(F.col("before") == 0).select("part", group, "first")
    per_part = groups.groupBy("part").agg(F.count("*").alias("groups"))  # one row per range
    offset = F.coalesce(F.sum("groups").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1
    trees = groups.withColumn("rank", rank).join(F.broadcast(per_part.select("part", offset.alias("offset"))), "part")
    trees = trees.select(F.col(group).alias("_group"), (F.col("offset") + F.col("rank")).cast("long").alias("tree"))
    ranges = ranges.join(trees, ranges[group].eqNullSafe(trees["_group"])).drop("_group")
    spans = ranges.select(F.col("part").alias("_part"), F.col(group).alias("_group"), "tree", "n", (F.col("before") - F.col("first")).alias("_shift"))
    found = placed.join(spans, (placed["part"] == spans["_part"]) & placed[group].eqNullSafe(spans["_group"]))
    return found.withColumn("i", F.col("at") + F.col("_shift")).drop("part", "at", "_part", "_group", "_shift")


def with_siblings(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Nodes (tree, i, n, digest, ...) with the joined digests of their siblings to the left and to the right."""
    slot = F.pmod("i", F.lit(fanout))
    if fanout == 2:
        places = F.array(F.col("i").bitwiseXOR(F.lit(1)))
    else:
        places = F.transform(F.sequence(F.lit(1), F.lit(fanout - 1)), lambda k: F.col("i") - slot + F.pmod(slot + k, F.lit(fanout)))
    wanted = nodes.select("tree", "i", F.explode(places).alias("j")).where(F.col("j") < F.col("n"))
    met = wanted.join(nodes.select("tree", F.col("i").alias("j"), F.col("digest").alias("sibling")), ["tree", "j"])
    lists = met.groupBy("tree", "i").agg(F.array_sort(F.collect_list(F.struct("j", "sibling"))).alias("siblings"))
    side = lambda keep: F.aggregate(F.filter("siblings", keep), F.lit(b""), lambda all_, s: F.concat(all_, s["sibling"]))
    lists = lists.select("tree", "i", side(lambda s: s["j"] < F.col("i")).alias("left"), side(lambda s: s["j"] > F.col("i")).alias("right"))
    none = F.lit(b"")
    return nodes.join(lists, ["tree", "i"], "left").withColumns({side: F.coalesce(side, none) for side in ("left", "right")})


class Trees:
    """Trees over numbered leaves (tree, i, n, digest, ...), built level by level up to one root each."""

    def __init__(self, leaves: DataFrame, name: str, fanout: int = FANOUT):
        self.leaves, self.levels, self.fanout = leaves, [], fanout
        nodes, roots = leaves, []
        largest = leaves.agg(F.max("n")).first()[0] or 0
        while True:
            height = len(self.levels)
            roots.append(nodes.where("n = 1").select("tree", F.lit(height).alias("height"), "digest"))
            if largest <= 1:
                break
            level = written(with_siblings(nodes.where("n > 1"), fanout), f"{name}-level-{height}")
            self.levels.append(level)
            up = lambda c: F.floor(F.col(c) / fanout).cast("long")
            parent = _digest(_hex(F.concat("digest", "right")))
            nodes = level.where(F.pmod("i", F.lit(fanout)) == 0).select("tree", up("i").alias("i"), F.ceil(F.col("n") / fanout).cast("long").alias("n"), parent.alias("digest"))
            largest = -(-largest // fanout)
        self.roots = roots[0]
        for more in roots[1:]:
            self.roots = self.roots.unionByName(more)

    def paths(self, above: DataFrame) -> DataFrame:
        """Every leaf with its ``path``: its siblings on each level, from the bottom up, then the path ``above`` its root.

        ``above`` has tree, height and path per tree; its other columns are handed down to the leaves, whose own columns stay.
        """
        handed = [c for c in above.columns if c not in ("tree", "height", "path")]
        place = ["tree", "i"]
        found = None
        for height in reversed(range(len(self.levels) + 1)):
            columns = [c for c in self.leaves.columns if c not in place] if height == 0 else []
            at_root = above.where(F.col("height") == height).drop("height")
            if height:
                at_root = at_root.withColumn("i", F.lit(0).cast("long"))
            else:
                at_root = self.leaves.where("n = 1").join(at_root, "tree")
            level = at_root.select(*place, *columns, "path", *handed)
            if found is not None:
                parents = found.withColumnRenamed("i", "parent").withColumnRenamed("path", "upper")
                nodes = self.levels[height].withColumn("parent", F.floor(F.col("i") / self.fanout).cast("long"))
                path = F.concat(F.array(F.struct("left", "right")), "upper")
                level = level.unionByName(nodes.join(parents, ["tree", "parent"]).select(*place, *columns, path.alias("path"), *handed))
            found = level
        return found


def folded(leaf: Column, path: Column) -> Column:
    """The root (hex) that a leaf (hex) leads to when it is hashed with the siblings of its path, level by level."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(_hex(level["left"]), node, _hex(level["right"])), 256))


def manifest(docs: DataFrame, leaf: Column, altered: Column, id_column: str = "doc_id", source_column: str = "source", fanout: int = FANOUT) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) per row of ``docs``.

    ``leaf`` is the text that a row's leaf hashes, and ``altered`` the text found when the row is checked against the manifest.  Leaves
    are ordered by id (NULL first), then by digest, and sources by their bytes, NULL first.  ``proof_sha256`` is the digest of all
    siblings on the way to the root; ``folded_root`` is the root that the checked text leads to, and ``verified`` says whether it is the root of
    the manifest.  Repeated rows are leaves of their own.  A NULL source is a source like any other.  An empty table gives an empty result.
    """
    if fanout < 2:
        raise ValueError("a parent needs at least two nodes")
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), _digest(leaf).alias("digest"), _digest(altered).alias("checked"))
    leaves = written(numbered(rows, ["id", "digest"], "source", "manifest-leaves").drop("source"), "manifest-numbered")
    sources = Trees(leaves, "manifest-sources", fanout)
    subroots = written(sources.roots, "manifest-subroots")
    # One tree over the subroots, which are numbered already.
    count = subroots.count()
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("i"), F.lit(count).cast("long").alias("n"), "digest")
    corpus = Trees(top, "manifest-corpus", fanout)
    above = corpus.roots.select("tree", "height", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    proofs = corpus.paths(above).select(F.col("i").alias("tree"), "path", "root")
    paths = sources.paths(subroots.withColumnRenamed("digest", "subroot").join(proofs, "tree"))
    siblings = F.aggregate("path", F.lit(""), lambda text, level: F.concat(text, _hex(level["left"]), _hex(level["right"])))
    found = paths.select(
        "id",
        _hex("digest").alias("leaf"),
        _hex("subroot").alias("subroot"),
        _hex("root").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(_hex("checked"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, _CAPITALS, _SMALL)
