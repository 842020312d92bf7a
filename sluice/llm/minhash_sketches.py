"""Near-duplicate detection by MinHash: fast similarity sketches, banding, exact verification.

A sketch has ``BANDS * ROWS`` coordinates.  In each round every shingle of a text is hashed to
one of them and leaves its hash value there, if no earlier round and no smaller value did;
later rounds visit the coordinates one by one, so all of them fill.  Two sketches agree in a
coordinate with a chance equal to their texts' similarity, and the number of agreements is
more closely concentrated than for independent hashes.

Texts that agree in all coordinates of a band share a bucket.  Every link found there is
confirmed on the full sets of shingles:

1. The texts of a bucket are compared with its most central one, the text that meets others
   most often in all buckets.  That links most copies in as many comparisons as there are
   texts.
2. What a small bucket still holds of different groups is compared pair by pair, if one bit of
   each coordinate agrees often enough.
3. Large buckets with different groups are full of texts that are alike, but just not enough.
   Tasks compare them in blocks of a fixed size and return no more links than it takes to
   connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.shared import portions, stored
from sluice.sources.tables import read_table

SHINGLE_WORDS = 4
#: Texts are linked if they share this many percent of their shingles.
PERCENT = 80
#: Of texts that share 80 % of their shingles, one pair in ten million meets in no band.
BANDS, ROWS = 40, 5
SIZE = BANDS * ROWS
#: Such texts have 180 equal bits on average; fewer than this have a chance of about one in a billion.
LEAST_EQUAL_BITS = 148
#: Texts of a bucket that are compared pair by pair, and of a block of crowded buckets.
CROWD, BLOCK_TEXTS = 32, 2048
STRIP = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A-Z are lower-cased and words are what ASCII white space separates.  A text of fewer words
    is one shingle, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, last = b" ".join(words), min(width, len(words)) - 1
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    spans = zip((ends - lengths).tolist(), (ends - 1)[last:].tolist(), strict=False)
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, len(words) - last))


def sketches(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The fast similarity sketch of each set that isn't empty: (sets, coordinates), all filled."""
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    table = np.full(len(sets) * size, np.iinfo(np.uint64).max)
    for turn in range(2 * size):
        mixed = (items ^ np.uint64((turn + 1) * 0xD6E8FEB86659FD93 % (1 << 64))) * MIX
        mixed = (mixed ^ mixed >> np.uint64(32)) * MIX
        place = (mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else np.uint64(turn - size)
        value = np.uint64(turn) << np.uint64(32) | (mixed ^ mixed >> np.uint64(29)) & np.uint64(0xFFFFFFFF)
        np.minimum.at(table, owner * size + place.astype(np.int64), value)
        unfilled = (table.reshape(-1, size) == np.iinfo(np.uint64).max).any(axis=1)
        if not unfilled.any():
            break
        items, owner = items[unfilled[owner]], owner[unfilled[owner]]
    return table.reshape(-1, size)


def _sketch_rows(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, sha (of the text), n_shingles, buckets (one for each band), bits (one of each coordinate)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            for start, end in portions(pc.binary_length(texts).to_pylist()):
                sets = [shingles(t.as_py(), width) for t in texts[start:end]]
                full = np.flatnonzero([len(s) > 0 for s in sets])
                buckets, bits = [None] * len(sets), [None] * len(sets)
                if len(full):
                    found = sketches([sets[i] for i in full])
                    keys = np.zeros((len(full), BANDS), np.uint64)
                    for row in range(ROWS):
                        keys = (keys ^ keys >> np.uint64(31)) * MIX + found[:, row::ROWS]
                    keys = (keys ^ keys >> np.uint64(31)) * MIX + np.arange(BANDS, dtype=np.uint64)
                    # bit 7 of a coordinate's value, filled up to whole numbers of 64 bits
                    ones = np.zeros((len(full), -(-SIZE // 64) * 64), np.uint8)
                    ones[:, :SIZE] = found >> np.uint64(7) & np.uint64(1)
                    packed = np.packbits(ones, axis=1).view(np.int64)
                    for i, k, b in zip(full.tolist(), keys.view(np.int64).tolist(), packed.tolist(), strict=True):
                        buckets[i], bits[i] = k, b
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], batch.column(1)[start:end], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(buckets, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                    ["doc_id", "sha", "n_shingles", "buckets", "bits"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", _text_key(), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, sha binary, n_shingles long, buckets array<long>, bits array<long>")


def _text_key() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("sha")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose texts share ``percent`` of their shingles.  ``texts`` has text_no and text."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (b, one, other) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True)):
                if b != last:
                    last, last_set = b, shingles(other.as_py(), width)
                own = shingles(one.as_py(), width)
                shared = len(np.intersect1d(own, last_set, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(own) + len(last_set) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left = texts.select(F.col("text_no").alias("a"), F.col("text").alias("one"))
    right = texts.select(F.col("text_no").alias("b"), F.col("text").alias("other"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def _equal_bits(left: str, right: str) -> Column:
    """How many of the sketches' bits agree."""
    words = -(-SIZE // 64)
    return F.lit(words * 64) - sum((F.bit_count(F.col(f"{left}{i}").bitwiseXOR(F.col(f"{right}{i}"))) for i in range(words)), F.lit(0))


def links_of_block(block: pa.Table, width: int, percent: int) -> pa.Table:
    """Links (a, b) that connect the groups of a block; its rows have text_no, root and text."""
    numbers, texts = block["text_no"].to_numpy(), block["text"].to_pylist()
    sets = [shingles(text, width) for text in texts]
    sizes = np.array([len(s) for s in sets])
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(item, kind="stable")]
    counts = np.bincount(item)
    ends = np.cumsum(counts)
    group = np.unique(block["root"].to_numpy(), return_inverse=True)[1]
    links, at = [], 0
    for i, size in enumerate(sizes):
        own = item[at : at + size]
        at += size
        shared = np.zeros(len(sets), np.int64)
        for some in np.array_split(own, 1 + counts[own].sum() // STRIP):
            n = counts[some]
            places = np.arange(n.sum()) + np.repeat(ends[some] - np.cumsum(n), n)
            shared += np.bincount(owner[places], minlength=len(sets))
        near = np.flatnonzero((100 * shared >= percent * (size + sizes - shared)) & (group != group[i]))
        for g in np.unique(group[near]):
            links.append((numbers[i], numbers[near[group[near] == g][0]]))
        group[np.isin(group, group[near])] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def block_links(crowded: DataFrame, texts: DataFrame, width: int, percent: int, block_texts: int) -> DataFrame:
    """Links among the texts of crowded buckets: each two texts that buckets connect meet in some block.

    ``crowded`` has bucket, text_no and root.  A neighbourhood of connected buckets is dealt
    out to blocks, and a task holds two blocks at a time.
    """
    first = crowded.groupBy("bucket").agg(F.min("text_no").alias("b"))
    around = connected_components(crowded.join(first, "bucket").select(F.col("text_no").alias("a"), "b"))
    rows = crowded.select("text_no", "root").distinct().join(around.select(F.col("node").alias("text_no"), F.col("root").alias("area")), "text_no")
    blocks = rows.groupBy("area").agg(F.ceil(F.count("*") / block_texts).alias("blocks"))
    own = F.pmod(F.xxhash64("text_no"), F.col("blocks"))
    rows = rows.join(blocks, "area").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("area", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "text_no", "root")
    rows = rows.join(texts, "text_no")

    def compare(block: pa.Table) -> pa.Table:
        return links_of_block(block, width, percent)

    return rows.groupBy("area", "low", "high").applyInArrow(compare, "a long, b long")


def text_links(
    members: DataFrame, texts: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, crowd: int = CROWD, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Groups of linked texts: node, root.

    ``members`` has bucket, text_no, the text's score (how often it meets others) and its
    sketch's bits x0, x1 ...  Every two texts of a bucket are compared, unless they are known
    to be in one group already or their sketches rule a link out.
    """
    words = -(-SIZE // 64)
    enough = LEAST_EQUAL_BITS + words * 64 - SIZE  # bits that fill up are equal
    bits = [f"x{i}" for i in range(words)]
    pivots = members.groupBy("bucket").agg(F.max(F.struct("score", "text_no", *bits)).alias("pivot"))
    near = members.join(pivots, "bucket").select("text_no", *bits, F.col("pivot.text_no").alias("b"), *(F.col(f"pivot.{x}").alias(f"p{x}") for x in bits))
    near = near.where((F.col("text_no") != F.col("b")) & (_equal_bits("x", "px") >= enough))
    links = stored(confirmed(near.select(F.col("text_no").alias("a"), "b").distinct(), texts, width, percent), "pivot-links")

    rooted = members.join(connected_components(links).withColumnRenamed("node", "text_no"), "text_no", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "text_no"))
    groups = rooted.groupBy("bucket").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = stored(rooted.join(groups.where("low <> high").drop("low", "high"), "bucket"), "mixed-buckets")
    few = mixed.where(F.col("texts") <= crowd)
    other = few.select(F.col("bucket").alias("place"), F.col("text_no").alias("b"), F.col("root").alias("group"), *(F.col(x).alias(f"y{x}") for x in bits))
    across = (F.col("bucket") == F.col("place")) & (F.col("root") != F.col("group")) & (F.col("text_no") > F.col("b"))
    rest = few.join(other, across & (_equal_bits("x", "yx") >= enough)).select(F.col("text_no").alias("a"), "b").distinct()
    rest = confirmed(rest, texts, width, percent)
    crowded = block_links(mixed.where(F.col("texts") > crowd).select("bucket", "text_no", "root"), texts, width, percent, block_texts)
    return connected_components(links.union(rest).union(crowded))


def near_copies(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, crowd: int = CROWD, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if they share ``percent`` (80 or more) of their distinct shingles;
    component_id is the smallest doc_id that links reach, the document's own included.  A text
    without words is linked with nothing.  ``docs`` needs doc_id and text; other columns are
    ignored.  Null ids are never the smallest unless a component has no others, and a document
    without an id is kept only then.  Rows that repeat are linked and each has a row here.  An
    empty table gives an empty result.
    """
    if percent < PERCENT:
        raise ValueError(f"the sketches are made to find texts that share {PERCENT} % of their shingles or more")
    rows = stored(_sketch_rows(docs, width), "sketches")
    filled = rows.where("n_shingles > 0")
    distinct = filled.groupBy("sha").agg(F.min("doc_id").alias("first_id"), F.min("buckets").alias("buckets"), F.min("bits").alias("bits"))
    distinct = stored(distinct.withColumn("text_no", F.monotonically_increasing_id()), "distinct-texts")
    places = distinct.select("text_no", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    own = places.join(shared, "bucket").groupBy("text_no").agg(F.sum("n").alias("score"), F.collect_list("bucket").alias("own"))  # up to BANDS
    sketched = distinct.select("text_no", *(F.col("bits")[i].alias(f"x{i}") for i in range(-(-SIZE // 64))))
    members = own.join(sketched, "text_no").withColumn("bucket", F.explode("own")).drop("own")
    members = stored(members, "bucket-members")
    wanted = distinct.join(members.select("text_no").distinct(), "text_no").select("sha", "text_no")
    texts = docs.select(_text_key(), "text").join(wanted, "sha").dropDuplicates(["sha"]).select("text_no", "text")
    groups = text_links(members, stored(texts, "compared-texts"), width, percent, crowd, block_texts).withColumnRenamed("node", "text_no")

    rooted = distinct.select("sha", "text_no", "first_id").join(groups, "text_no", "left").withColumn("root", F.coalesce("root", "text_no"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rows.select("doc_id", "sha", "n_shingles").join(rooted.join(smallest, "root").select("sha", "component_id"), "sha", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share most of their word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"))
