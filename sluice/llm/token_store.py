"""Token ids of a corpus as compact binary files with quick access to single documents.

Documents lie in ascending id order.  Each is compressed on its own, with a zstandard
dictionary trained on serialized id arrays, so that short documents compress well and one
can be read without its neighbours.  Many documents make a pack, a row of the table
``packs``:

==============  =============================================================
part, pack      place in the order: parts ascend, and packs within a part
before, tokens  token ids of the part's earlier packs, and of this one
doc_ids         the documents' ids
offsets         where each document's frame begins in ``frames``, and its end
frames          the compressed documents, one after another
width           bytes of one id (2 or 4, little-endian)
dictionary      SHA-256 of the dictionary; empty if there is none
==============  =============================================================

The dictionary itself is the one row of the table ``dictionary`` (sha256, content).
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from sluice.llm.shared import portions, sample_texts
from sluice.llm.trie_bpe import byte_characters
from sluice.sources.tables import read_table
from sluice.streaming.workdir import new_run_dir

END = 1
#: Texts that the dictionary is trained on, at most, and its size in bytes.
DICTIONARY_TEXTS = 1000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: Words whose ids a worker keeps at hand; with more, it keeps those of the latest texts.
KNOWN = 600_000
#: Letters and signs that Python, Arrow and the tokenizer treat alike, whatever stands beside
#: them: printable ASCII, precomposed Latin letters but not the dotted capital I, Cyrillic,
#: kana, Chinese characters and common punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏЀ-џぁ-ゖァ-ヺー一-鿿"
SIGNS = "!-@\\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧、-〄〈-】"
LETTERS_ONLY = re.compile(f"[{LETTERS}]+")
#: What makes a text unusual: other characters, or what may begin a special token.
UNUSUAL = rf"<\||[^{LETTERS}{SIGNS} \n\r\t]"
PACK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "pack": pa.int32(),
        "before": pa.int64(),
        "tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "frames": pa.binary(),
        "width": pa.int32(),
        "dictionary": pa.string(),
    }
)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case, looking repeated words up.

    Such a tokenizer treats words one by one.  Arrow finds the distinct words of many texts
    and puts their ids together again.  Unless a text is unusual, its case is dropped and signs
    are parted from the letters before them first, which leaves fewer distinct words.  Words of
    plain letters go straight to the tokenizer's model, others through all of it.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = {2: "H", 4: "I"}[self.width]
        self.letters = str.maketrans({chr(b): c for c, b in byte_characters().items()})
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if LETTERS_ONLY.fullmatch(word):
            lower = word.lower()
            letters = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def _learn_words(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > KNOWN:
            self.words = {w: self.words[w] for w in words if w in self.words}
        self.words.update(zip(new, map(self._word, new), strict=True))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian integers."""
        given = pc.fill_null(pa.array(texts, pa.large_string()), "")
        parted = pc.replace_substring_regex(pc.utf8_lower(given), r"(\pL)([^\pL\s])", r"\1 \2")
        ready = pc.if_else(pc.match_substring_regex(given, UNUSUAL), given, parted)
        split = pc.split_pattern(pc.replace_substring(ready, "\n", " "), " ")
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn_words(distinct)
        ids = pa.array(map(self.words.__getitem__, distinct), pa.large_binary(), size=len(distinct))
        joined = pa.ListArray.from_arrays(split.offsets, ids.take(words.indices))
        return pc.binary_join(joined, pa.scalar(b"", pa.large_binary())).to_pylist()


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(path)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for such samples; empty if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(content: bytes) -> dict[str, zstandard.ZstdCompressionDict]:
    return {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}


def write_store(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every text and write the store to the new folder ``path``.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document ends with the
    id ``END``, so a null or empty text has one id.  Null ids come first; rows of one id are
    ordered by their text.  Every executor must be able to open the file ``tokenizer``.
    """
    spark = docs.sparkSession
    sample = sample_texts(docs, docs.select("doc_id", F.lit(1).alias("label")), DICTIONARY_TEXTS, DICTIONARY_TEXTS)
    coder = encoder(tokenizer)
    content = train_dictionary(coder.encode_batch([text for text, _ in sample]))
    name = hashlib.sha256(content).hexdigest() if content else ""
    shared = spark.range(1).select(F.lit(name).alias("sha256"), F.lit(bytearray(content)).alias("content"))
    shared.write.parquet(os.path.join(path, "dictionary"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(tokenizer), TaskContext.get().partitionId()
        press = zstandard.ZstdCompressor(level=LEVEL, **_dictionary(content))
        end, number, before = np.array([END], f"<u{coder.width}").tobytes(), 0, 0
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for first, last in portions(pc.binary_length(texts).to_pylist()):
                coded = [ids_ + end for ids_ in coder.encode_batch(texts[first:last].to_pylist())]
                frames = [press.compress(ids_) for ids_ in coded]
                offsets = np.cumsum([0, *map(len, frames)])
                tokens = sum(map(len, coded)) // coder.width
                place = {"part": part, "pack": number, "before": before, "tokens": tokens}
                documents = {"doc_ids": ids[first:last].to_pylist(), "offsets": offsets, "frames": b"".join(frames)}
                row = place | documents | {"width": coder.width, "dictionary": name}
                yield pa.RecordBatch.from_pylist([row], PACK_SCHEMA)
                number, before = number + 1, before + tokens

    order = ["doc_id", F.xxhash64("text"), "text"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    ordered.mapInArrow(pack, from_arrow_schema(PACK_SCHEMA)).write.parquet(os.path.join(path, "packs"))


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The store's dictionary, checked against its hash."""
    name, content = spark.read.parquet(os.path.join(path, "dictionary")).first()
    if name != (hashlib.sha256(content).hexdigest() if content else ""):
        raise ValueError(f"the dictionary of {path} doesn't match its hash")
    return bytes(content)


def frame_ids(row: dict, at: int, press: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids of a pack's document number ``at``; only its own frame is read."""
    start, end = row["offsets"][at : at + 2]
    return np.frombuffer(press.decompress(row["frames"][start:end]), f"<u{row['width']}")


def read_store(spark: SparkSession, path: str, value: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ``value`` of its ids, of SQL type ``kind``.

    ``start`` counts the ids of all documents before it.
    """
    content = read_dictionary(spark, path)
    packs = spark.read.parquet(os.path.join(path, "packs"))
    totals = packs.groupBy("part").agg(F.sum("tokens").alias("own"))
    earlier = F.sum("own").over(Window.orderBy("part")) - F.col("own")
    totals = F.broadcast(totals.select("part", earlier.alias("earlier")))  # a row for each task that wrote
    packs = packs.join(totals, "part").withColumn("before", F.col("before") + F.col("earlier"))
    name = hashlib.sha256(content).hexdigest() if content else ""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(**_dictionary(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError("a pack was written with another dictionary")
                ids = [frame_ids(row, at, press) for at in range(len(row["doc_ids"]))]
                counts = np.array([len(own) for own in ids])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["before"] + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "value": [value(own) for own in ids],
                    }
                )

    return packs.mapInArrow(unpack, f"doc_id long, start long, n_tokens long, value {kind}")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of each stored document with this id, from its own frame only."""
    press = zstandard.ZstdDecompressor(**_dictionary(read_dictionary(spark, path)))
    packs = spark.read.parquet(os.path.join(path, "packs")).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    found = packs.orderBy("part", "pack").toLocalIterator()
    return [frame_ids(row, at, press) for row in found for at, own in enumerate(row["doc_ids"]) if own == doc_id]


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to a new store, read it back and describe what it holds.

    Returns doc_id, start, n_tokens and ids_crc32, the crc32 of the ids as little-endian
    unsigned 32-bit integers.  The tokenizer is word_bpe_49k.json in TOKENIZER_DIR unless
    told otherwise.  The store lies under the session's checkpoint folder.
    """
    path = new_run_dir(spark, "token-store")
    write_store(read_table(spark, tables_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    found = read_store(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return found.withColumnRenamed("value", "ids_crc32")
