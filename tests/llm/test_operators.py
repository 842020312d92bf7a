"""Corpus operators against plain-Python versions, on small rows made up for the test.

The rows have nulls in every column, repeated rows, ties, empty and long texts, and extra
columns whose names clash with the operators' own.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from sluice.llm import exact_dedup, language_crf, nearest, repeated_spans, revisits, simhash_anchors, source_mix, token_store
from sluice.streaming.workdir import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key string, text_sha256 string"


def made_up_rows() -> list[tuple]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(200)]
    passage = " ".join(draw.choices(words, k=120))
    texts = [None, "", " ", "a", "a\n b", "a b ", " a b", "é " * 900, passage, passage.replace(" ", "\n", 3)]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(25)]
    texts += [f"{' '.join(draw.choices(words, k=20))} {passage} {i}" for i in range(8)]
    rows = [(i, t, "en", draw.choice(["x", "x", "y", "z", None]), 1, 7, "k", "s") for i, t in enumerate(texts)]
    return rows + [rows[9], rows[20], (None, "a b", None, None, None, None, None, None), (3, "other", None, "x", 0, 0, "", "")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha, seen = hashlib.sha256(text.encode()).hexdigest(), False
        for i in ids:
            want[i, keep, len(ids), i == keep and not seen, sha] += 1
            seen |= i == keep
    assert Counter(map(tuple, exact_dedup.find_copies(docs, capacity=4).collect())) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_mix_reaches_targets(docs, rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    names = sorted(s for s in sizes if s is not None) + [None]
    weights, targets = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}
    left, open_ = 1.5 * sum(sizes.values()), set(names)
    while open_:  # share by weight; full sources leave their excess to the others
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in full} if full else {s: weights[s] * level for s in open_}
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    found = source_mix.mix_documents(docs, block_words=8).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert r.taken <= 2 * r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 16 for s in names)


def test_mix_holds_whole_blocks(docs, rows):
    pieces, slots = source_mix.draw_mix(docs, block_words=8, shards=4).collect(), defaultdict(list)
    for r in pieces:
        slots[r.source, r.slot].append(r)
    blocks = defaultdict(set)
    for (source, _), parts in slots.items():
        assert len({(r.shard, r.block) for r in parts}) == 1
        blocks[source, parts[0].block].add(tuple(sorted((r.doc_id or -1, r.first_word, r.n_words) for r in parts)))
    assert all(len(same) == 1 for same in blocks.values())  # a block has the same words in each of its slots
    short = Counter(source for (source, _), same in blocks.items() if sum(n for *_, n in next(iter(same))) != 8)
    assert max(short.values(), default=0) <= 1  # only a source's last block
    assert {r.shard for r in pieces} == {0, 1, 2, 3}
    taken, sizes = Counter(), Counter()
    for r in pieces:
        taken[r.doc_id, r.source] += r.n_words
    for r in source_mix.mix_documents(docs, block_words=8, shards=4).collect():
        sizes[r.doc_id, r.source] += r.taken
    assert +sizes == taken


def test_a_bucket_owner_finds_copies_and_chains(docs, rows):
    index = exact_dedup.build_index(docs, capacity=4).collect()
    texts = Counter(re.sub(r"[\x20\x09-\x0d]+", " ", text or "") for _, text, *_ in rows)
    assert Counter({r.text_sha256: r.group_size for r in index}) == Counter({hashlib.sha256(t.encode()).hexdigest(): n for t, n in texts.items()})
    buckets = Counter((r.depth, r.bucket) for r in index)
    assert len(buckets) > 1 and max(buckets.values()) <= 4 and {r.chain for r in index} == {1}
    assert all((r.key % (1 << 64)) >> (64 - r.depth) == r.bucket for r in index)


def test_near_copies(docs, rows):
    prints = [(doc_id, simhash_anchors.fingerprint(text)) for doc_id, text, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(prints):
            group[i] = min(group[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 3)
    least = defaultdict(list)
    for (doc_id, _), g in zip(prints, group, strict=True):
        least[g].append(doc_id)
    want = Counter((i, p, min(x for x in least[g] if x is not None)) for (i, p), g in zip(prints, group, strict=True))
    found = simhash_anchors.near_copies(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == want


def test_one_near_copy_of_each_group_stays(spark):
    # Made-up texts; upper case doesn't change a fingerprint.
    draw = random.Random(8)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(4))
    rows = [(None, a), (None, a.upper()), (None, b), (7, c), (3, c.upper()), (7, d), (7, d), (None, d), (None, None), (None, "")]
    kept = simhash_anchors.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    found = Counter((r.doc_id, (r.text or "").lower()) for r in kept.collect())
    assert found == Counter([(None, a), (None, b), (3, c), (7, d), (None, "")])


@pytest.mark.parametrize("shard", [1 << 20, 1500])
def test_repeated_passages(docs, rows, shard):
    texts, n = [(text or "").encode() for _, text, *_ in rows], 100
    seen = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    want = Counter()
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            if seen[text[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        spans = len(re.findall(b"\1+", gone))
        want[doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    found = repeated_spans.remove_repeats(docs, length=n, shard_bytes=shard).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want


def test_only_passages_of_full_length_go(spark):
    # Made-up passages of over 50 words: one just too short in bytes, the others long enough.
    draw = random.Random(6)
    passages = {n: "".join(draw.choices("abcde ", k=n)) for n in (399, 400, 700)}
    rows = []
    for n, passage in passages.items():
        for i in (1, 2):
            before, after = ("".join(draw.choices("fghijk ", k=900)) for _ in range(2))
            rows.append((10 * n + i, f"{before}{i}{passage}{i}{after}"))
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {3991: 0, 3992: 0, 4001: 400, 4002: 400, 7001: 700, 7002: 700}


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(draw.normal(size=(60, 8)).round(1))}
    vectors[7] = vectors[11]  # a tie
    bad = [(100, None), (101, [0.0] * 8), (102, [float("nan")] + [1.0] * 7), (103, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *bad, (5, vectors[5])], "id long, vector array<double>")
    found = nearest.nearest(table.where("id % 10 = 0 OR id > 99"), table, k=4).collect()
    want = []
    for q in range(0, 60, 10):
        near = sorted((np.sqrt(((np.array(v) - vectors[q]) ** 2).sum()), i) for i, v in vectors.items() if i != q)[:4]
        want += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == [pytest.approx(w) for w in want]


def test_token_store_round_trip(spark, docs, rows):
    path, tokenizer = new_run_dir(spark, "store"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(docs, tokenizer, path)
    found = token_store.read_store(spark, path, lambda ids: ids.tolist(), "array<long>").collect()
    coder, want = token_store.WordEncoder(tokenizer), Counter()
    for doc_id, text, *_ in rows:
        want[doc_id, (*np.frombuffer(coder.encode_batch([text])[0], "<u2").tolist(), token_store.END)] += 1
    assert Counter((r.doc_id, tuple(r.value)) for r in found) == want
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    assert len(token_store.read_document(spark, path, 20)) == 2


def test_revisits(spark):
    t, page = datetime(2026, 1, 1), "http://Site.example:80/a/?b=2&a=1&utm_source=x#top"
    captures = [
        (1, page, t, 200, {"ETag": '"v1"', "Content-Type": "text/html"}, "old"),
        (2, page, t + timedelta(days=3), 200, {"ETag": '"v2"', "Date": "then"}, "new"),
        (3, "https://www.site.example/a?a=1&b=2", t + timedelta(days=1), 304, {"etag": 'W/"v1"', "Content-Type": "x", "Date": "now"}, None),
        (4, page, t + timedelta(days=9), 304, {"ETag": '"v1"'}, None),
        (5, page, t, 304, {"ETag": '"v1"'}, None),
        (6, page, t + timedelta(days=4), 304, None, None),
        (7, None, t, 304, None, None),
        (8, page, t, 500, None, None),
    ]
    table = spark.createDataFrame(captures, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    found = {r.capture_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in found.items()} == {3: (1, "same"), 4: (2, "changed"), 5: (None, "missing"), 6: (2, "unchecked")}
    assert found[3].headers == {"etag": 'W/"v1"', "content-type": "text/html", "date": "now"}
    assert found[3].body_sha256 == hashlib.sha256(b"old").hexdigest() and found[4].headers is None


@pytest.mark.parametrize("doc_id, lang", [(1, None), (None, "en")])
def test_documents_stay_without_a_language_to_learn(spark, doc_id, lang):
    texts = ["some words", "日本", "é", "12 !", "", None]
    table = spark.createDataFrame([(doc_id, text, lang) for text in texts], "doc_id long, text string, lang string")
    assert [r.text for r in language_crf.keep_identified(table).collect()] == texts[:3]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for result in (
        exact_dedup.find_copies(none), source_mix.mix_documents(none), simhash_anchors.near_copies(none),
        repeated_spans.remove_repeats(none), nearest.nearest(*[spark.createDataFrame([], "id long, vector array<float>")] * 2),
    ):
        assert result.count() == 0
