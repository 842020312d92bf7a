"""Near-duplicate detection: 64-bit SimHash fingerprints linked through anchor points.

Two fingerprints that differ in at most three bits differ in at most one bit of their
first 31 or of their next 31 bits.  Each half is a point of a space in which the words of
a Hamming code are the anchors: every point lies within one bit (the covering radius) of
exactly one anchor, its home.  A point is sent to every anchor within two bits, radius
plus threshold, which are 16 at most.  So of two points one bit apart, each reaches the
other's home, and comparing the points of each anchor finds every link.

Only distinct fingerprints are compared, and an anchor yields no more links than it takes
to connect its points, so large groups of copies don't multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.shared import portions, stored
from sluice.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
HALF = 31
#: Points of an anchor that are compared with their next neighbours, all anchors at once.
FEW = 8
STRIP = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included.

    A-Z are lower-cased and words are what ASCII white space separates.  A bit is set if
    it is set in over half of the shingles' XXH64 hashes.  A text of fewer words is one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words)) - 1
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts, ends = (ends - lengths).tolist(), (ends - 1)[width:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(ends), STRIP):
        spans = zip(starts[first : first + STRIP], ends[first : first + STRIP], strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, end in portions(pc.binary_length(texts).to_pylist()):
                found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts[start:end]], np.uint64)
                yield pa.RecordBatch.from_arrays([ids[start:end], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """For the low 16 and the upper 15 bits of a half: the exclusive or of its set bits' places, from 1."""
    bits = np.arange(1 << 16)[:, None] >> np.arange(16) & 1
    return tuple(np.bitwise_xor.reduce(bits * (np.arange(16) + first), axis=1) for first in (1, 17))


def _flips() -> np.ndarray:
    """For each syndrome, the changes that lead to the anchors within two bits; the home comes first."""
    flips = np.full((32, 16), -1, np.int64)
    flips[0, 0] = 0
    for s in range(1, 32):
        pairs = [(1 << a - 1) | (1 << b - 1) for a, b in combinations(range(1, 32), 2) if a ^ b == s]
        flips[s, : 1 + len(pairs)] = [1 << s - 1, *pairs]
    return flips


LOW, HIGH = _syndromes()
FLIPS = _flips()


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within two bits of each fingerprint's halves."""
    rows, found = [], []
    for half in range(2):
        own = (points.view(np.uint64) >> np.uint64(half * HALF)).astype(np.int64) & (1 << HALF) - 1
        flips = FLIPS[LOW[own & 0xFFFF] ^ HIGH[own >> 16]]
        row, at = np.nonzero(flips >= 0)
        rows.append(row)
        found.append(own[row] ^ flips[row, at] | half << HALF)
    return np.concatenate(rows), np.concatenate(found)


def connect(points: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every two points which links of at most ``most_bits`` connect."""
    links = []
    while len(points):
        reached, points = [points[:1]], points[1:]
        while reached:
            for point in reached.pop():
                near = np.bitwise_count(points ^ point) <= most_bits
                if near.any():
                    links.append((np.full(near.sum(), point), points[near]))
                    reached.append(points[near])
                    points = points[~near]
    return links


def links_of_anchors(anchor: np.ndarray, points: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the points of each anchor; rows are sorted by anchor."""
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(starts, len(anchor)))
    few = np.repeat(sizes <= FEW, sizes)
    links = []
    for step in range(1, FEW):
        at = np.flatnonzero((anchor[step:] == anchor[:-step]) & few[step:])
        at = at[np.bitwise_count(points[at] ^ points[at + step]) <= most_bits]
        links.append((points[at], points[at + step]))
    for i in np.flatnonzero(sizes > FEW):
        links += connect(points[starts[i] : starts[i] + sizes[i]], most_bits)
    a, b = (np.concatenate(side) for side in zip(*links, strict=True))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def near_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints which links of at most ``most_bits`` (3 or fewer) connect.

    ``distinct`` has each fingerprint once.  A task reads its anchors in order and holds one
    of them at a time, 16 bytes for each distinct fingerprint near it.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"halves are only sure to be close for up to {MOST_BITS} differing bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(points), STRIP // 4):
                own = points[start : start + STRIP // 4]
                rows, found = anchors(own)
                yield pa.RecordBatch.from_pydict({"anchor": found, "fingerprint": own[rows]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, points = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        waiting = []
        for batch in _with_end(batches):
            if batch is not None:
                own = batch.column(0).to_numpy(zero_copy_only=False)
                waiting.append((own, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
                if own[0] == own[-1]:  # an anchor's points may fill many batches
                    continue
            if waiting:
                anchor, points = (np.concatenate(side) for side in zip((anchor, points), *waiting, strict=True))
            waiting = []
            whole = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                a, b = links_of_anchors(anchor[:whole], points[:whole], most_bits)
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})
            anchor, points = anchor[whole:], points[whole:]

    replicas = distinct.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
    by_anchor = replicas.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(compare, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, and None after the last."""
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def print_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Each distinct fingerprint with the smallest doc_id that links reach: fingerprint, component_id."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, most_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    rooted = rooted.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed), component_id.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits;
    component_id is the smallest doc_id that links reach, the document's own included.
    ``docs`` needs doc_id and text; other columns are ignored.  Texts without words have
    fingerprint 0 and are linked like any other.  Null ids are never the smallest, unless a
    component has no others.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    return prints.join(print_groups(prints, most_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all columns: the one with the smallest id, null ids last.

    Ids may be null or repeat, so documents are told apart by id and text.  Of rows that
    share both, one stays.
    """
    sha = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), sha.alias("sha"))
    prints = stored(fingerprints(docs.select(key.alias("doc_id"), "text")), "fingerprints")
    stays = print_groups(prints).select(F.col("component_id").alias("key")).distinct()
    one = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(stays, "key", "left_semi").withColumn("n", one).where("n = 1").select("doc.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
