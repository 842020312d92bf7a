"""Byte-pair encoding of whole corpora by walking a trie of distinct words.

How a word splits into tokens follows from its prefixes: of the tokens that may end a
prefix, just one fits behind the last token of what is left (the two stay apart when
encoded together).  So each node of a trie of words needs only its last token, and words
that share a prefix share the work on it.  Sorted words are the trie in depth-first order.
Only nodes where a token may end are visited.  Arrow finds the distinct words of many texts
and puts their ids together again.

Results equal those of the ``tokenizers`` library for byte-level vocabularies that split
text by the usual pattern (letters, numbers, others, each with a space before it).
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.shared import portions
from sluice.sources.tables import read_table

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A word begins at each space, except for one between other white space, or between that and the end.
BEGIN = re.compile(r"(?= )(?:(?<!\s)|(?= \S))")
WHITE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
#: Parts words in texts that don't contain it.
MARK = "\0"
#: Words whose encodings a worker keeps at hand; with more, it keeps those of the latest texts.
KNOWN = 250_000
#: Bytes of text that are encoded at once: with more, words are looked up less often, but take more memory.
PORTION = 2_000_000
#: Bytes at the end of a prefix by which its tokens are found.
TAIL = 4
#: Long words are walked in steps of so many bytes, which bounds the recursion.
STEP = 200
#: A rank above all merges.
NEVER = 1 << 40


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for 256 and up in turn.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenLengths(dict):
    """For the last ``TAIL`` bytes of a prefix (all, if it has fewer), lengths of tokens that may end it."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        self.tokens, self.longer = tokens, defaultdict(set)
        for token in tokens:
            if len(token) > TAIL:
                self.longer[token[-TAIL:]].add(len(token))

    def __missing__(self, tail: bytes) -> list[int]:
        found = {n for n in range(1, len(tail) + 1) if tail[-n:] in self.tokens} | self.longer.get(tail, set())
        self[tail] = lengths = sorted(found, reverse=True)
        return lengths


class TrieEncoder:
    """Encodes texts to token ids, written in decimal and joined by commas."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, letters = described["model"], byte_characters()
        self.ids = {bytes(letters[c] for c in token): str(i) for token, i in model["vocab"].items() if all(c in letters for c in token)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(bytes(letters[c] for c in side) for side in pair): rank for rank, pair in enumerate(pairs)}
        self.halves = {left + right: (left, right) for left, right in self.ranks}
        self.tokens = {token: token for token in self.ids}  # keeps one object for each token
        self.lengths = TokenLengths(self.ids)
        self.special = {t["content"]: str(t["id"]) for t in described["added_tokens"]}
        special = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = re.compile(f"({special})") if special else None
        #: Texts in which a word may begin elsewhere than at each space.
        self.uneven = "|".join(filter(None, [rf"\x00|{WHITE} (?:{WHITE}|\z)", special]))
        self.bytes_of = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.words = dict(self.special)

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens, encoded together, come out as they are.

        They don't if some part that ends the left token merges with one that begins the
        right token before either is merged into its own token.  Of equal merges the one
        further left comes first.
        """
        ranks, halves = self.ranks, self.halves
        begins, until = [], NEVER  # parts that begin the right token, and the merge that ends each
        part = right
        while part:
            begins.append((part, until))
            pair = halves.get(part)
            part, until = (pair[0], ranks[pair]) if pair else (b"", until)
        part, until = left, NEVER
        while part:
            for other, other_until in begins:
                rank = ranks.get((part, other), NEVER)
                if rank < until and rank <= other_until and rank != NEVER:
                    return False
            pair = halves.get(part)
            part, until = (pair[1], ranks[pair]) if pair else (b"", until)
        return True

    def walk(self, pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Encode distinct pieces in depth-first order of their trie."""
        ids, known, apart, lengths = self.ids, self.tokens, self.apart, self.lengths
        word, last = b"", [b""]  # the last token of each prefix of the word, empty until it is asked for

        def find_last(end: int) -> bytes:
            for length in lengths[word[max(0, end - TAIL) : end]]:
                if length > end or not (token := known.get(word[end - length : end])):
                    continue
                if length == end:
                    break
                pair = (last[end - length] or find_last(end - length), token)
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(*pair)
                if fits:
                    break
            last[end] = token
            return token

        for following in sorted(piece.encode() for piece in pieces):
            shared = 0
            for a, b in zip(word, following, strict=False):
                if a != b:
                    break
                shared += 1
            word, end = following, len(following)
            last[shared + 1 :] = [b""] * (end - shared)
            for step in range(STEP, end, STEP):
                last[step] or find_last(step)
            tokens = []
            while end:
                token = last[end] or find_last(end)
                tokens.append(ids[token])
                end -= len(token)
            yield word.decode(), ",".join(reversed(tokens))
        for found in (apart, lengths):
            if len(found) > KNOWN:
                found.clear()

    def _learn_words(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > KNOWN:
            self.words = self.special | {w: self.words[w] for w in words if w in self.words}
        cut = [PIECE.findall(w) for w in new]
        known = dict(self.walk({p for found in cut for p in found}))
        self.words.update((w, ",".join([known[p] for p in found])) for w, found in zip(new, cut, strict=True))

    def _encode_words(self, texts: pa.ListArray) -> pa.Array:
        """The ids of texts that are given as lists of words."""
        words = texts.values.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn_words(distinct)
        coded = pa.array(map(self.words.__getitem__, distinct), pa.large_string(), size=len(distinct))
        joined = pc.binary_join(pa.ListArray.from_arrays(texts.offsets, coded.take(words.indices)), pa.scalar(",", pa.large_string()))
        return pc.utf8_ltrim(joined, ",")  # a text's first word may be empty

    def _split(self, text: str) -> list[str]:
        """The words of any text, each with the space before it; special tokens are words."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        return [w for part in parts for w in ([part] if part in self.special else BEGIN.split(part)) if w]

    def encode_batch(self, texts: list[str | None]) -> list[str]:
        """The ids of each text; an empty string for one without tokens."""
        given = pc.fill_null(pa.array(texts, pa.large_string()), "")
        uneven = pc.match_substring_regex(given, self.uneven)
        marked = pc.replace_substring(pc.if_else(uneven, "", given), " ", MARK + " ")
        coded = self._encode_words(pc.split_pattern(marked, MARK))
        if pc.any(uneven).as_py():
            lists = pa.array(map(self._split, given.filter(uneven).to_pylist()), pa.list_(pa.large_string()))
            coded = pc.replace_with_mask(coded, uneven, self._encode_words(lists))
        return coded.to_pylist()

    def decode(self, ids: str) -> str:
        """The text of comma-joined ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


@cache
def encoder(path: str) -> TrieEncoder:
    """One encoder for each Python worker."""
    return TrieEncoder(path)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode its ids again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``docs`` needs doc_id and text; other columns are ignored.  The digests are of the
    decimal ids joined by commas and of the decoded text.  A null text counts as empty and
    has no tokens.  ``vocabulary`` is a file of the tokenizers library that every executor
    can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, end in portions(pc.binary_length(texts).to_pylist(), PORTION):
                coded = coder.encode_batch(texts[start:end].to_pylist())
                columns = [
                    ids[start:end],
                    pa.array([c.count(",") + 1 if c else 0 for c in coded], pa.int64()),
                    pa.array([hashlib.sha256(c.encode()).hexdigest() for c in coded]),
                    pa.array([hashlib.sha256(coder.decode(c).encode()).hexdigest() for c in coded]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by byte_bpe_50k.json in TOKENIZER_DIR unless told otherwise."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(read_table(spark, tables_dir, "documents"), path)
