"""Remove long passages that occur more than once anywhere in the corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere else.
Comparing all suffixes of a corpus is needless: equal strings have equal anchors.  The
anchor of a string is where its 32-byte window with the smallest hash begins, so it depends
on nothing outside the string.  Neighbouring strings with one anchor form a run.

1. Runs with the same text are repeated throughout; they are only counted.
2. Runs that share an anchor's window but not all their text are *contested*.  One copy of
   each such text goes to the shard of its anchor, and every shard builds a suffix array
   (ranks refined by doubling, as Larsson and Sadakane do) up to the length asked for.
3. An anchor with more texts than a shard holds is spread over several; their strings are
   merged by binary search among the sorted digests of all its shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import stored
from sluice.sources.tables import read_table

LENGTH = 400
WINDOW = 32
#: Bytes that are searched for anchors at once, and bytes of one suffix array.
PIECE = 1 << 19
SHARD = 1 << 18
PLACE_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``WINDOW`` bytes from each place on, built by doubling."""
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while width < WINDOW:
        left, right = hashes[:-width], hashes[width:]
        hashes = (left ^ left >> np.uint64(29)) * MIX + right
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes


def find_runs(texts: list[bytes], length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of starts that share an anchor: text (its number), first, starts, anchor, content.

    ``anchor`` is the hash of the anchor's window, ``content`` one of all bytes that the
    run's strings cover and of the anchor's place among them.  Texts together may have up
    to 2**24 bytes.
    """
    joined = b"".join(texts)
    data, sizes = np.frombuffer(joined, np.uint8), np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if len(data) < length:
        return {name: np.zeros(0, np.int64) for name in ("text", "first", "starts", "anchor", "content")}
    hashes, places = window_hashes(data), length - WINDOW + 1
    keys = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(keys) // places) * places, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, places)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(data) - length + 1
    anchor = (np.minimum(to_end[:n], from_start[places - 1 : places - 1 + n]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = np.arange(n) + length <= ends[owner]
    new = inside & np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first[1:], n)
    whole = np.append(0, np.cumsum(inside))
    starts = whole[stop] - whole[first]
    at = anchor[first]
    spans = zip(first.tolist(), (first + starts + length - 1).tolist(), (at - first).tolist(), strict=True)
    content = np.array([xxhash.xxh64_intdigest(joined[a:b], place) for a, b, place in spans], np.uint64)
    text = owner[first]
    own = {"text": text, "first": first - (ends - sizes)[text], "starts": starts}
    return own | {"anchor": hashes[at].view(np.int64), "content": content.view(np.int64)}


def string_classes(data: np.ndarray, length: int) -> np.ndarray:
    """For each place the rank of its string of ``length`` bytes: equal ranks mean equal strings.

    Suffixes are sorted by eight bytes first.  Each round sorts those that still tie by the
    ranks of what follows, which doubles the compared length.  Strings that the end of the
    data cuts short have no defined rank.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + n]
    order = np.argsort(key)
    fresh = np.append(True, key[order[1:]] != key[order[:-1]])
    rank = np.empty(n + length, np.int64)
    rank[n:] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    done = 8
    while done < length:
        step = min(done, length - done)
        sizes = np.bincount(rank[:n], minlength=n)
        tied = np.flatnonzero(sizes[rank[:n]] > 1)
        if not len(tied):
            break
        pair = rank[tied] << 32 | rank[tied + step] + 1
        by = np.argsort(pair)
        pair, tied = pair[by], tied[by]
        own = pair >> 32
        group = np.append(True, own[1:] != own[:-1])
        fresh = np.append(True, pair[1:] != pair[:-1])
        places = np.arange(len(tied))
        offset = np.maximum.accumulate(np.where(fresh, places, 0)) - np.maximum.accumulate(np.where(group, places, 0))
        rank[tied] = own + offset
        done += step
    return rank[:n]


def string_digests(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit digest of the ``length`` bytes from each place on (none for cut strings)."""
    base, inverse = 0x2545F4914F6CDD1D, pow(0x2545F4914F6CDD1D, -1, 1 << 64)
    value = (data.astype(np.uint64) + np.uint64(77)) * MIX
    value ^= value >> np.uint64(31)
    powers = np.cumprod(np.append(1, np.full(len(data), base)).astype(np.uint64))
    undo = np.cumprod(np.append(1, np.full(len(data), inverse)).astype(np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(value * powers[:-1]))
    return (sums[length:] - sums[:-length]) * undo[: len(data) - length + 1]


def repeated_in_shards(
    rows: Iterator[tuple[int, int, int, bytes]], length: int, shard_bytes: int = SHARD
) -> Iterator[tuple[int, int, int, int]]:
    """Which starts of contested texts are repeated: anchor, content, from and to (exclusive).

    Rows (anchor, content, starts, text) come sorted by anchor.
    """
    shard: list[tuple[int, int, int, bytes]] = []
    waiting: list[tuple[int, int, np.ndarray, np.ndarray]] = []  # of an anchor with several shards

    def spans(anchor: int, content: int, again: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], again.astype(np.int8), [0])))).tolist()
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            yield anchor, content, start, end

    def merge() -> Iterator[tuple[int, int, int, int]]:
        every = np.sort(np.concatenate([np.unique(digests) for *_, digests in waiting]))
        for anchor, content, again, digests in waiting:
            found = np.searchsorted(every, digests, "right") - np.searchsorted(every, digests, "left")
            yield from spans(anchor, content, again | (found > 1))
        waiting.clear()

    def search(more: int | None) -> Iterator[tuple[int, int, int, int]]:
        """Build the shard's suffix array; ``more`` is the anchor that goes on in the next one."""
        data = np.frombuffer(b"".join(text for *_, text in shard), np.uint8)
        begins = np.cumsum([0, *(len(text) for *_, text in shard)])
        starts = np.concatenate([b + np.arange(row[2]) for b, row in zip(begins, shard, strict=False)])
        classes = string_classes(data, length)[starts]
        again = np.bincount(classes, minlength=1)[classes] > 1
        digests = string_digests(data, length)[starts] if more is not None or waiting else starts
        at = 0
        for anchor, content, n, _ in shard:
            if waiting and waiting[-1][0] != anchor:
                yield from merge()
            own = slice(at, at + n)
            if anchor == more or waiting:
                waiting.append((anchor, content, again[own], digests[own]))
            else:
                yield from spans(anchor, content, again[own])
            at += n
        shard.clear()

    size = 0
    for row in rows:
        if size + len(row[3]) > shard_bytes and shard:
            yield from search(row[0] if row[0] == shard[-1][0] else None)
            size = 0
        shard.append(row)
        size += len(row[3])
    if shard:
        yield from search(None)
    if waiting:
        yield from merge()


def _key(text: Column) -> Column:
    """Tells rows apart; rows that share it are equal in id and text."""
    return F.xxhash64("doc_id", text)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs of all texts: doc, first, starts, anchor, content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys: list[int], offsets: list[int], texts: list[bytes]) -> pa.RecordBatch:
            found = find_runs(texts, length)
            text = found.pop("text").astype(np.int64)
            found["first"] = found["first"] + np.array(offsets, np.int64)[text]
            return pa.RecordBatch.from_pydict({"doc": np.array(keys, np.int64)[text]} | found)

        for batch in batches:
            keys, offsets, texts, size = [], [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_py().encode()
                for at in range(0, max(1, len(data) - length + 1), PIECE):  # pieces overlap by length - 1
                    part = data[at : at + PIECE + length - 1]
                    keys.append(key)
                    offsets.append(at)
                    texts.append(part)
                    size += len(part)
                    if size > PIECE:
                        yield out(keys, offsets, texts)
                        keys, offsets, texts, size = [], [], [], 0
            if texts:
                yield out(keys, offsets, texts)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(_key(text).alias("doc"), text.alias("text"))
    return rows.mapInArrow(run, "doc long, first long, starts long, anchor long, content long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    ``docs`` needs doc_id and text; other columns are ignored.  Texts are UTF-8 bytes, null
    counts as empty, and no string crosses documents.  ``kept`` joins the bytes that stay;
    n_spans counts the maximal runs of bytes that go.  Of repeated strings none stays.
    """
    runs = stored(_runs(docs, length), "runs")
    # min over one number: the run of a content that stands for all of them
    contents = runs.groupBy("anchor", "content", "starts").agg(
        F.count("*").alias("n"), F.min(F.xxhash64("doc", "first")).alias("example")
    )
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    marks = contents.join(anchors, "anchor").where("n > 1 OR contents > 1")
    marked = stored(runs.join(marks, ["anchor", "content", "starts"]), "repeated-runs")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.cast("binary").alias("text"), _key(text).alias("doc"))
    examples = marked.where("contents > 1").where(F.xxhash64("doc", "first") == F.col("example"))
    examples = examples.groupBy("doc").agg(F.collect_set(F.struct("anchor", "content", "starts", "first")).alias("runs"))
    cut = rows.join(examples, "doc").select("text", F.explode("runs").alias("run"))
    piece = F.expr(f"substring(text, int(run.first) + 1, int(run.starts) + {length - 1})")
    contested = cut.select("run.anchor", "run.content", "run.starts", piece.alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = repeated_in_shards(given, length, shard_bytes)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some, strict=True)], ["anchor", "content", "from", "to"])

    by_anchor = contested.repartition("anchor").sortWithinPartitions("anchor", "content")
    partly = by_anchor.mapInArrow(search, "anchor long, content long, from long, to long")
    whole = marked.where("n > 1").select("doc", F.col("first").alias("from"), (F.col("first") + F.col("starts")).alias("to"))
    partly = marked.where("n = 1").join(partly, ["anchor", "content"])
    partly = partly.select("doc", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))
    spans = whole.union(partly).groupBy("doc").agg(F.collect_set(F.struct("from", "to")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for data, found in zip(batch.column(1), batch.column(2), strict=True):
                data, out, end, n = data.as_py(), [], 0, 0
                for first, last in sorted((s["from"], s["to"]) for s in found.as_py() or ()):
                    if first > end or not n:  # what lies between stays
                        out.append(data[end:first])
                        n += 1
                    end = max(end, last + length - 1)
                out.append(data[end:])
                kept.append(b"".join(out))
                counts.append((len(data), len(data) - len(kept[-1]), n))
            sizes = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *sizes, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ready = rows.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return ready.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats in every document, and the digest of what stays."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
