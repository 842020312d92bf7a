"""Mix sources to target weights.

The words of each source form one long stream, cut into blocks of fixed length.  The mix
is a row of slots.  A source gets as many slots as its target needs; each slot draws its
output shard, so a source's counts over the shards are multinomial while its total stays
on target.  A pseudorandom permutation of the source's block numbers tells which block
fills a slot, and blocks are joined to slots by number.  After as many slots as the
source has blocks, the next pass over it begins with a new permutation, so no block is
taken a second time before all were taken once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import stored
from sluice.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SHARDS = 256
#: A source's documents are numbered in this many portions side by side.
PORTIONS = 1024
#: Slots are drawn in ranges of this many, by up to SLOT_TASKS tasks.
SLOTS_A_ROW = 1 << 14
SLOT_TASKS = 10_000
PERMUTATION_ROUNDS = 8


def permuted(index: Column, length: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. length-1, by swap-or-not rounds.

    Each round pairs every number with another one, and a hash of the pair decides
    whether the two change places.
    """

    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, turn), length) - x, length)
        swap = F.xxhash64(turn, seed, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap_or_not)


def number_words(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, and each document's place: portion, row_no and words before it there."""
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS)).alias("portion"),
    )
    order = Window.partitionBy("source", "portion").orderBy("doc_id", "size")
    return sized.withColumn("row_no", F.row_number().over(order)).withColumn(
        "before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """source, source_size, source_no and target, from a table of source and source_size.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``most`` times its source; the excess goes to the
    others by weight.  So target = min(most * size, level * weight), where the level is
    the largest that any number of full sources, taken in order of size / weight, gives.
    There is one row per source, so one task may order them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.pmod(F.col("source_no"), F.lit(len(weights))).cast("int")
    filled = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))
    lighter = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - filled) / (F.sum("weight").over(everything) - lighter)
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("source_size") * most, F.col("level") * F.col("weight")))
        .select("source", "source_size", "source_no", "target")
    )


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """The mix: source_no, slot, shard and the number of the block that fills the slot."""
    sized = targets.select(
        "source_no",
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        F.col("source_size"),
        F.col("target"),
    ).where("source_size > 0")
    # the last block may be short, so a slot takes source_size / blocks words on average
    sized = sized.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    sized = sized.where("slots > 0")
    rows = sized.withColumn("first", F.explode(F.expr(f"sequence(0L, slots - 1, {SLOTS_A_ROW}L)")))
    last = F.least(F.col("first") + SLOTS_A_ROW, F.col("slots")) - 1
    # A fixed number of partitions: Spark would merge these few small rows into one task.
    n_ranges = sized.select(F.sum(F.ceil(F.col("slots") / SLOTS_A_ROW))).first()[0] or 1
    dealt = rows.repartition(min(n_ranges, SLOT_TASKS), "source_no", "first")
    slots = dealt.withColumn("slot", F.explode(F.sequence("first", last)))
    seed = F.xxhash64("source_no", F.floor(F.col("slot") / F.col("blocks")))
    return slots.select(
        "source_no",
        "slot",
        F.pmod(F.xxhash64("slot", "source_no"), F.lit(shards)).alias("shard"),
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), seed).alias("block"),
    )


def _fill_slots(docs: DataFrame, block_words: int, shards: int) -> DataFrame:
    """The pieces of documents in each block, once for each slot that the block fills.

    Pieces that the mix leaves out come once, with a null slot; so do documents without words.
    """
    rows = stored(number_words(docs), "numbered-words")
    in_order = Window.partitionBy("source").orderBy("portion")
    portions = rows.groupBy("source", "portion").agg(F.sum("size").alias("words"))
    starts = portions.withColumn("start", F.sum("words").over(in_order) - F.col("words"))
    sizes = portions.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes), "source-targets")

    named = targets.withColumnRenamed("source", "name")
    places = starts.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), F.col("portion").alias("part"), "start", "source_no", "source_size", "target"
    )
    same_place = F.col("source").eqNullSafe(F.col("name")) & (F.col("portion") == F.col("part"))
    placed = rows.join(places, same_place).withColumn("begin", F.col("start") + F.col("before"))
    placed = placed.withColumn("end", F.col("begin") + F.col("size"))
    blocks = F.expr(f"CASE WHEN size > 0 THEN sequence(begin div {block_words}, (end - 1) div {block_words}) END")
    pieces = placed.withColumn("block", F.explode_outer(blocks))
    from_block = F.col("block") * block_words
    first = F.greatest("begin", from_block)
    pieces = pieces.withColumn("first_word", first - F.col("begin")).withColumn(
        "n_words", F.least("end", from_block + block_words) - first
    )
    # Both sides grow with the corpus, so neither may be broadcast.
    slots = mix_slots(targets, block_words, shards).hint("merge")
    return pieces.join(slots, ["source_no", "block"], "left")


def draw_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """The mix itself: shard, source, slot, block, doc_id, first_word and n_words.

    A shard holds its slots in order; a slot holds the words of one block, which are
    ``n_words`` words of each of these documents, from word ``first_word`` (from 0) on.
    Documents are treated as ``mix_documents`` says; an empty table gives an empty mix.
    """
    filled = _fill_slots(docs, block_words, shards).where("slot IS NOT NULL")
    return filled.select("shard", "source", "slot", "block", "doc_id", "first_word", "n_words")


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken (words in the mix).

    ``docs`` needs doc_id, text and source; other columns are ignored.  A null text has
    no words, a null source is a source of its own, repeated rows are separate documents.
    An empty table gives an empty result.
    """
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words")))
    return (
        _fill_slots(docs, block_words, shards)
        .groupBy("source_no", "portion", "row_no", "doc_id", "source", "size", "source_size", "target")
        .agg(F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole and with all columns, each as often as it is taken.

    A document of which the mix takes 1.3 times its words comes once or, with a chance of
    0.3 drawn from its id, twice.  Documents without words go.
    """
    plan = mix_documents(docs).where("size > 0").groupBy("doc_id", "source", "size")
    plan = plan.agg(F.avg("taken").alias("taken")).select(
        F.col("doc_id").alias("id"), F.col("source").alias("name"), F.col("size").alias("n"), "taken"
    )
    rows = docs.select(
        F.struct("*").alias("doc"), "doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("n"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    times = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    return rows.join(plan, same).withColumn("copy", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
