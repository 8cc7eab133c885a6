"""Near-duplicate texts by SimHash: fingerprints within a few bits of each other, and the groups they form.

Candidates come from anchor points.  A fingerprint is cut into halves; of two fingerprints that differ in
at most three bits, some half differs in at most one.  The anchors of a half are the words of a covering
code (a Hamming code with one free bit): every 32-bit value lies within one bit of an anchor.  Each
fingerprint has its home at its nearest anchor and visits every anchor within covering radius plus
threshold, two bits, so the homes of its near neighbours are always among its visits.  Homes and visitors
are compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeprobe.llm.common import written
from lakeprobe.operators.graph import connected_components
from lakeprobe.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Homes of one anchor compared in one task; more are dealt out over several tasks, each of which sees all visitors.
ANCHOR_HOMES = 4096
#: Anchors with more homes than that, up to which their list is broadcast; a longer list is joined by a shuffle.
BROADCAST_ANCHORS = 100_000

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set where more than half of the hashes have them set."""
    lanes = (hashes[:, None] >> _SHIFTS) & _LANES  # eight one-byte counters in each number
    counted = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)  # 255 fit into a byte
    set_in = counted.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)  # [shift, byte]
    return int.from_bytes(np.packbits((set_in.T * 2 > len(hashes)).ravel(), bitorder="little").tobytes(), "little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    return majority_bits(np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, text_key, fingerprint) per row; ``text_key`` is a hash of the text that tells rows with one id apart."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, text_key long, fingerprint long")


_BITS = np.uint64(1) << np.arange(32, dtype=np.uint64)


def _syndromes(half: np.ndarray) -> np.ndarray:
    """The place of the bit that leads to the nearest anchor: places of the set bits, combined by exclusive or."""
    places = np.zeros(len(half), np.int64)
    for bit in range(5):
        mask = _BITS[[p for p in range(32) if p >> bit & 1]].sum()
        places |= (np.bitwise_count(half & mask).astype(np.int64) & 1) << bit
    return places


def homes(half: np.ndarray) -> np.ndarray:
    """The nearest anchor of each 32-bit value; at most one bit away."""
    place = _syndromes(half)
    return np.where(place == 0, half, half ^ _BITS[place])


def visits(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within two bits of each 32-bit value: (index of the value, anchor)."""
    place = _syndromes(half)
    index, anchor = [np.arange(len(half))], [homes(half)]
    on = np.flatnonzero(place == 0)  # an anchor itself: only the free bit leads to another one
    index.append(on)
    anchor.append(half[on] ^ _BITS[0])
    for p in range(32):
        off = np.flatnonzero((place != 0) & (p < (p ^ place)))
        index.append(off)
        anchor.append(half[off] ^ _BITS[p] ^ _BITS[p ^ place[off]])
    return np.concatenate(index), np.concatenate(anchor)


def _anchor_rows(batches: Iterator[pa.RecordBatch], home: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.asarray(batch.column(0)).view(np.uint64)
        for side in (0, 1):
            half = (prints >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)
            index, anchor = (np.arange(len(half)), homes(half)) if home else visits(half)
            key = (anchor | np.uint64(side << 32)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[index].view(np.int64))], ["anchor", "fingerprint"])


def _near(home: np.ndarray, visitor: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what lies within ``max_bits`` among homes and visitors: a few per fingerprint, never all pairs."""
    for h in range(0, len(home), 1024):
        for v in range(0, len(visitor), 4096):
            a, b = home[h : h + 1024], visitor[v : v + 4096]
            near = np.bitwise_count(a[:, None] ^ b) <= max_bits
            met = near.any(axis=0)
            near, b = near[:, met], b[met]
            if not len(b) or len(a) == len(b) == 1 and a[0] == b[0]:
                continue
            label = np.arange(len(b))
            while True:  # the smallest visitor reachable; usually two rounds
                of_home = np.where(near, label, len(b)).min(axis=1)
                lower = np.where(near, of_home[:, None], len(b)).min(axis=0)
                if (lower == label).all():
                    break
                label = lower
            yield b, b[label]
            at = of_home < len(b)
            yield a[at], b[of_home[at]]


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare homes with visitors where rows come sorted by anchor, task part and homes first."""
    rest = [np.empty(0, np.int64)] * 4

    def groups(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchor, part, guest, prints = columns
        new = np.ones(len(anchor) + 1, bool)
        new[1:-1] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])
        starts = np.flatnonzero(new)
        seen = np.concatenate([[0], np.cumsum(guest == 0)])
        size, living = np.diff(starts), np.diff(seen[starts])
        links = [
            pair
            for k in np.flatnonzero((living > 0) & (size > 2))  # two rows are one fingerprint at home and as its own visitor
            for pair in _near(
                prints[starts[k] : starts[k] + living[k]].view(np.uint64), prints[starts[k] + living[k] : starts[k + 1]].view(np.uint64), max_bits
            )
        ]
        if links:
            a, b = (np.concatenate(x) for x in zip(*links))
            keep = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[keep].view(np.int64)), pa.array(b[keep].view(np.int64))], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([r, np.asarray(c)]) for r, c in zip(rest, batch.columns)]
        if not len(rows[0]):
            continue
        same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        cut = int(np.argmax(same))  # the last group may go on in the next batch
        rest = [r[cut:] for r in rows]
        if cut:
            yield from groups([r[:cut] for r in rows])
    if len(rest[0]):
        yield from groups(rest)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links between distinct fingerprints that join exactly those connected through steps of ``max_bits`` or less.

    ``prints`` has one column of distinct 64-bit fingerprints.  ``max_bits`` can be 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of up to 3 bits")
    home = prints.mapInArrow(lambda x: _anchor_rows(x, True), "anchor long, fingerprint long")
    visitor = prints.mapInArrow(lambda x: _anchor_rows(x, False), "anchor long, fingerprint long")
    crowded = checkpointed(
        home.groupBy("anchor").count().where(F.col("count") > ANCHOR_HOMES).select("anchor", F.ceil(F.col("count") / ANCHOR_HOMES).cast("long").alias("parts"))
    )
    if crowded.count() <= BROADCAST_ANCHORS:
        crowded = F.broadcast(crowded)
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    home = home.join(crowded, "anchor", "left").select("anchor", F.pmod(F.xxhash64("fingerprint"), parts).alias("part"), F.lit(0).cast("long").alias("guest"), "fingerprint")
    visitor = visitor.join(crowded, "anchor", "left").select(
        "anchor", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(1).cast("long").alias("guest"), "fingerprint"
    )
    return (
        home.unionByName(visitor)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "guest")
        .mapInArrow(lambda x: _compare(x, max_bits), "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, text_key, fingerprint, component_id) per row: its fingerprint and the smallest id of its group.

    Texts are linked when their fingerprints differ in at most ``max_bits`` bits, and groups follow links.
    NULL, empty and blank texts have fingerprint 0 and are linked like any other.  Repeated rows stay
    repeated.  A NULL id is never the smallest; a group in which every id is NULL has a NULL ``component_id``.
    An empty table gives an empty result.
    """
    rows = written(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    member = checkpointed(
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("root"))
    )
    smallest = checkpointed(member.groupBy("root").agg(F.min("id").alias("component_id")))
    member = checkpointed(member.join(smallest, "root").select("fingerprint", "component_id"))
    return rows.join(member, "fingerprint").select("id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` with one row left of each near-duplicate group: the one with the smallest id.

    Columns stay as they are.  Rows that share id and text count as one.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
    # NULL ids come last, so that a row with an id stands for its group where there is one
    first = groups.groupBy(F.coalesce("component_id", "fingerprint").alias("g"), F.col("component_id").isNull().alias("none")).agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_key")).alias("first")
    )
    first = checkpointed(first.select(F.col("first.id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key")))
    kept = docs.join(first, docs[id_column].eqNullSafe(first["_kept_id"]) & (F.xxhash64(docs[text_column]) == first["_kept_key"]))
    return kept.dropDuplicates(["_kept_id", "_kept_key"]).select(*[docs[c] for c in docs.columns])
