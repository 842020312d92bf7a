"""Phrases whose words keep company more often than chance, mined from a suffix tree in parts.

The tree of all word sequences of up to five words is never built whole.  As in the ERA
method it is partitioned vertically, by the words that a suffix begins with:

1. Words are counted, then prefixes of two words.  Only prefixes that are frequent enough
   can begin a phrase, and a suffix is cut where its next two words are not.
2. The prefixes are phrases of two words themselves.  For longer ones they are put into groups whose suffixes fit a memory budget.  Suffixes that are equal
   are counted before they are moved; a prefix over the budget fills several groups.
3. Every group builds its own subtree, and the totals of the leaves below a node count its
   phrase.

Which words and prefixes are frequent is kept in bit maps of fixed size.  A map that fills up
lets rare prefixes through, which costs shuffling but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import portions, stored
from sluice.sources.tables import read_table

LEAST = 100
WORDS = 5
BEST = 2000
UNKNOWN = "und"
#: Distinct suffixes, counted once for each batch of documents, that a group may hold.
BUDGET = 1_000_000
#: Bytes of text whose words are looked at together.
CHUNK = 1 << 22
#: Bits of a map of frequent hashes (16 MB), and of the prefix slots that are put into groups.
MAP_BITS, SLOT_BITS = 27, 16
#: Languages are ranked in so many portions first.
PORTIONS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)

#: What each byte is: 0 part of a word, 1 between words, 2 between pieces; and A-Z lower-cased.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def words_of(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The texts' words as codes, the distinct words by code, and the number of each word's piece."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    kinds = KINDS[data]
    inside = kinds == 0
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    letters = LOWER[data[inside]]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    piece = np.cumsum(kinds == 2)[starts] if len(starts) else np.zeros(0, np.int64)
    return coded.indices.to_numpy(), coded.dictionary, piece


def batches_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Words of some documents of one language at a time: lang, then as ``words_of`` returns them."""
    for batch in batches:
        langs, texts = batch.column(0).dictionary_encode(), batch.column(1)
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = texts.filter(pc.equal(langs.indices, code)).cast(pa.binary())
            for start, end in portions(pc.binary_length(own).to_pylist(), CHUNK):
                yield lang, *words_of(own[start:end].to_pylist())


def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one."""
    mixed = (hashes[:-1] ^ hashes[:-1] >> np.uint64(29)) * MIX + hashes[1:]
    return (mixed ^ mixed >> np.uint64(32)) * MIX


def bit_map(hashes: DataFrame, column: str) -> bytes:
    """The upper ``MAP_BITS`` bits of all hashes as a map of fixed size, built by the executors."""
    place = F.shiftrightunsigned(F.col(column), 64 - MAP_BITS) + 1  # Spark numbers a map's bits from 1
    rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in rows.toLocalIterator():  # 4,096 rows of 4 KB at most
        found[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return found.tobytes()


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, f and the word's hash, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words, _ in batches_of_words(batches):
            hashes = word_hashes(lang, words).view(np.int64)
            n = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(words), pa.string()), "word": words, "hash": hashes, "n": n})

    found = docs.mapInArrow(run, "lang string, word string, hash long, n long")
    return found.groupBy("lang", "word", "hash").agg(F.sum("n").alias("f"))


def count_prefixes(docs: DataFrame, frequent_words: Callable[[], np.ndarray]) -> DataFrame:
    """first, second (the hashes of two neighbouring words that are both frequent) and f."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent_words()
        for lang, codes, words, piece in batches_of_words(batches):
            own = word_hashes(lang, words)
            frequent, hashes = in_map(bits, own)[codes], own[codes]
            places = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:]))
            _, one, n = np.unique(pair_hashes(hashes)[places], return_index=True, return_counts=True)
            hashes, places = hashes.view(np.int64), places[one]
            yield pa.RecordBatch.from_pydict({"first": hashes[places], "second": hashes[places + 1], "n": n})

    return docs.mapInArrow(run, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("f"))


def with_prefix_hash(prefixes: DataFrame) -> DataFrame:
    """Add ``prefix``, the hash that ``pair_hashes`` gives two words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.stack([batch.column(k).to_numpy(zero_copy_only=False).view(np.uint64) for k in (0, 1)], axis=1)
            prefix = pair_hashes(pairs.ravel())[::2].view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prefix)], ["first", "second", "f", "prefix"])

    return prefixes.select("first", "second", "f").mapInArrow(run, "first long, second long, f long, prefix long")


def prefix_groups(prefixes: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of prefixes, by their hash's first bits: its first group, and how many it fills."""
    slot = F.shiftrightunsigned("prefix", 64 - SLOT_BITS).cast("int")
    load = np.zeros(1 << SLOT_BITS, np.int64)
    for row in prefixes.groupBy(slot.alias("slot")).agg(F.sum("f").alias("f")).toLocalIterator():  # 65,536 rows at most
        load[row.slot] = row.f
    before = np.cumsum(load) - load
    return before // budget, np.maximum(1, -(-load // budget))


def truncated_suffixes(
    docs: DataFrame, frequent_prefixes: Callable[[], np.ndarray], groups: tuple[np.ndarray, np.ndarray], most_words: int
) -> DataFrame:
    """Suffixes of three words or more, counted: part, lang, suffix (words joined by a space), n.

    A suffix begins with frequent prefixes and ends after ``most_words`` words, with its piece,
    or where two words are no frequent prefix.  ``part`` is the group; it is negative for prefixes that fill several.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent_prefixes()
        for lang, codes, words, piece in batches_of_words(batches):
            pairs = pair_hashes(word_hashes(lang, words)[codes])
            goes_on = np.append(in_map(bits, pairs) & (piece[:-1] == piece[1:]), np.zeros(most_words, bool))
            starts = np.flatnonzero(goes_on[:-1] & goes_on[1:])
            columns, more = [codes[starts]], np.ones(len(starts), bool)
            for k in range(1, most_words):
                more = more & goes_on[starts + k - 1]
                columns.append(np.where(more, codes[np.minimum(starts + k, len(codes) - 1)], -1))
            slots = (pairs[starts] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            rest = np.zeros(len(starts), np.uint64)
            for column in columns[2:]:
                rest = (rest + column.astype(np.uint64)) * MIX
            part = groups[0][slots] + ((rest >> np.uint64(33)) % groups[1][slots].astype(np.uint64)).astype(np.int64)
            part = np.where(groups[1][slots] > 1, -1 - part, part)
            names = [f"w{k}" for k in range(most_words)]
            table = pa.table({"part": part} | dict(zip(names, columns, strict=True)))
            table = table.group_by(["part", *names], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            spelt = [words.take(pa.array(c := table[name].to_numpy(), mask=c < 0)) for name in names]
            suffix = pc.binary_join_element_wise(*spelt, " ", null_handling="skip")
            yield from pa.table(
                {"part": table["part"], "lang": pa.array([lang] * len(table), pa.string()), "suffix": suffix, "n": table["count_all"]}
            ).to_batches()

    return docs.mapInArrow(run, "part long, lang string, suffix string, n long")


def subtree_counts(suffixes: pa.Table, least: int) -> pa.Table:
    """Build the subtree of one group's suffixes: lang, phrase, f of each node of three words or more.

    Sorted suffixes lie in the tree's order of leaves, so a node is a stretch of leaves that
    share their first words, and its count is the total of their counts.  Rare nodes are left
    out, unless other groups may have more of them.
    """
    split = pc.split_pattern(suffixes["suffix"].combine_chunks(), " ")
    sizes = pc.list_value_length(split).to_numpy()
    coded = split.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(sizes)), sizes)
    tree = np.full((len(sizes), int(sizes.max(initial=0)) + 1), -1, np.int32)
    tree[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row] + 1] = coded.indices.to_numpy()
    langs = suffixes["lang"].combine_chunks().dictionary_encode()
    tree[:, 0] = langs.indices.to_numpy()
    leaves = np.lexsort(tree.T[::-1])
    tree, n = tree[leaves], suffixes["n"].to_numpy()[leaves]
    at_least = least if suffixes["part"][0].as_py() >= 0 else 1
    new, found = np.zeros(len(tree), bool), []
    new[:1] = True
    for depth in range(tree.shape[1]):
        new[1:] |= tree[1:, depth] != tree[:-1, depth]
        if depth < 3:
            continue
        nodes = np.flatnonzero(new)
        total = np.add.reduceat(n, nodes)
        kept = (tree[nodes, depth] >= 0) & (total >= at_least)
        nodes, total = nodes[kept], total[kept]
        spelt = [coded.dictionary.take(pa.array(tree[nodes, k])) for k in range(1, depth + 1)]
        phrase = pc.binary_join_element_wise(*spelt, " ")
        found.append(pa.table({"lang": langs.dictionary.take(pa.array(tree[nodes, 0])), "phrase": phrase, "f": total}))
    return pa.concat_tables(found)


def count_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, most_words: int = WORDS, budget: int = BUDGET) -> DataFrame:
    """lang, phrase and f of all phrases of two to ``most_words`` words that occur ``least`` times or more.

    ``docs`` has lang and text without nulls; ``words`` is what ``count_words`` returns.
    """
    spark = docs.sparkSession
    word_map = spark.sparkContext.broadcast(bit_map(words.where(F.col("f") >= least), "hash"))
    prefixes = count_prefixes(docs, lambda: np.frombuffer(word_map.value, np.uint8)).where(F.col("f") >= least)
    prefixes = stored(with_prefix_hash(prefixes), "prefixes")
    prefix_map = spark.sparkContext.broadcast(bit_map(prefixes, "prefix"))
    groups = prefix_groups(prefixes, budget)
    suffixes = truncated_suffixes(docs, lambda: np.frombuffer(prefix_map.value, np.uint8), groups, most_words)

    def count(group: pa.Table) -> pa.Table:
        return subtree_counts(group, least)

    nodes = suffixes.groupBy("part").applyInArrow(count, "lang string, phrase string, f long")
    first, second = (words.select("lang", F.col("hash").alias(name), F.col("word").alias(f"{name}_word")) for name in ("first", "second"))
    pairs = prefixes.join(first, "first").join(second, ["lang", "second"])
    pairs = pairs.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "f")
    return nodes.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least).union(pairs)


def collocations(
    docs: DataFrame, least: int = LEAST, most_words: int = WORDS, best: int = BEST, budget: int = BUDGET
) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case, phrases don't cross ``.,;:!?`` or line ends, and overlapping
    occurrences all count.  n is the language's number of words, a the phrase's count, l and
    r those of its two parts at the cut that gives the lowest score, floor(1000*a*n / (l*r));
    of equal cuts the first counts.  A phrase inside a longer one that is as frequent is left
    out.  Ties in rank go to the more frequent phrase, then the smaller one in byte order.

    ``docs`` needs text and lang; other columns are ignored.  A null text has no words, a null
    language counts as ``und``, repeated rows count again, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(count_words(rows), "words")
    phrases = stored(count_phrases(rows, words, least, most_words, budget), "phrases")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))

    split = phrases.withColumn("words", F.split("phrase", " "))
    shorter = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    longer = split.where("size(words) > 2").select("lang", "f", F.explode(shorter).alias("part"))
    longer = longer.select("lang", F.array_join("part", " ").alias("phrase"), "f").distinct()
    candidates = split.join(longer, ["lang", "phrase", "f"], "left_anti")

    counts = phrases.unionByName(words.where(F.col("f") >= least).select("lang", F.col("word").alias("phrase"), "f"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"), cut)
    cuts = cuts.withColumn("left", F.array_join(F.expr("slice(words, 1, cut)"), " "))
    cuts = cuts.withColumn("right", F.array_join(F.expr("slice(words, cut + 1, size(words))"), " ")).drop("words")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    exact = "CAST(1000 * CAST(a AS DECIMAL(18, 0)) * n AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"
    cuts = cuts.join(totals, "lang").withColumn("score", F.expr(exact))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("at"))
    scored = scored.select("lang", "phrase", "at.a", "at.l", "at.r", "at.n", "at.score")

    order = (F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    portion = F.pmod(F.xxhash64("phrase"), F.lit(PORTIONS))
    for by in (["lang", portion], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= best)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most telling phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
