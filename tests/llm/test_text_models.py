"""Language, quality and tokenizers on small made-up texts, without Spark."""

import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import language_crf, quality_svm, trie_bpe
from sluice.llm.token_store import WordEncoder
from sluice.llm.trie_bpe import TrieEncoder

# Made-up texts: words of two invented languages, and odd cases of white space and scripts.
WORDS = {"aa": ["ratak", "toka", "arat", "kota"], "bb": ["milune", "nuli", "lumen", "enil"]}
ODD = [None, "", " ", "a  b", "a \n\n b\t", "\r\n x \x1c y", "it's WE'LL 3½", "<|endoftext|>a<|startoftext|> b", "日本 😀", "é É Σ İ", "a" * 300, " x　"]


def made_up(language: str, n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[language], k=n))


def odd_texts() -> list[str | None]:
    draw = random.Random(1)
    parts = ["the", "Ing", " ", "  ", "\n", "\t", "'s", "é", "1", "!", "_", "<|", "😀", "́", "ß"]
    return ODD + ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(500)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_trie_encoder_equals_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, library = TrieEncoder(path), Tokenizer.from_file(path)
    for text, ids in zip(odd_texts(), own.encode_batch(odd_texts()), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids == ",".join(map(str, want)), text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_trie_encoder_cuts_words_where_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = TrieEncoder(path), Tokenizer.from_file(path)
    draw = random.Random(3)
    parts = [" ", " ", "\n", "\t", "\0", "\x1c", "\x85", "\u3000", "the", "Ing", "'s", "1", "!", "日本", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)] + ["日本" * 400]
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert ids == ",".join(map(str, library.encode(text, add_special_tokens=False).ids)), repr(text)


def test_trie_encoder_cuts_repeated_words_once(monkeypatch):
    cut, pattern = [], trie_bpe.PIECE
    monkeypatch.setattr(trie_bpe, "PIECE", SimpleNamespace(findall=lambda text: cut.append(text) or pattern.findall(text)))
    # Made-up texts of many paragraphs, but with few different words.
    texts = ["\n\n".join(made_up("aa", 50, 5 * i + j) for j in range(5)) for i in range(100)]
    TrieEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode_batch(texts)
    assert sum(map(len, cut)) < 1000


def test_word_encoder_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = WordEncoder(path), Tokenizer.from_file(path)
    for text, ids in zip(odd_texts(), own.encode_batch(odd_texts()), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_word_encoder_treats_characters_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = WordEncoder(path), Tokenizer.from_file(path)
    texts = [f"A{chr(c)}B1 {chr(c)}'S" for c in range(1, 0x3100)]
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_encoder_encodes_words_once_whatever_their_case_and_signs(monkeypatch):
    encoded, encode = [], WordEncoder._word
    monkeypatch.setattr(WordEncoder, "_word", lambda self, word: encoded.append(word) or encode(self, word))
    own = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts of four words, each written in nine ways.
    texts = [" ".join(form(w) + sign for form in (str.lower, str.upper, str.title) for sign in ("", ",", ".")) for w in WORDS["aa"]]
    own.encode_batch(texts + texts)
    assert sorted(encoded) == sorted([*WORDS["aa"], ",", "."])


def test_language_model_labels_words_and_texts():
    model = language_crf.fit([(made_up(lang, 60, i), lang) for lang in WORDS for i in range(20)])
    texts = [made_up("aa", 30, 99), made_up("bb", 30, 99), made_up("aa", 40, 5) + " " + made_up("bb", 10, 5), None, "12 !"]
    languages, scores = model.predict(texts)
    assert languages == ["aa", "bb", "aa", "und", "und"]
    assert scores[0] > 0.9 and 0.5 < scores[2] < scores[0] and scores[3] == 0
    assert language_crf.fit([]).predict(["word"]) == (["und"], [0.0])


def test_texts_are_judged_whole_and_alone():
    # One made-up language has no spaces; its letters beyond the first words tell it apart.
    letters = {"xx": "日本語文字列長短", "yy": "中国汉语简体东西"}
    texts = {lang: ["".join(random.Random(i).choices(own, k=90)) for i in range(30)] for lang, own in letters.items()}
    rows = [(made_up(lang, 200, i), lang) for lang in WORDS for i in range(20)]
    model = language_crf.fit(rows + [(text, lang) for lang, own in texts.items() for text in own[:20]])
    assert all(model.predict(own[20:])[0] == [lang] * 10 for lang, own in texts.items())
    mixed = texts["xx"][25][:10] + texts["yy"][25] * 2  # one long run of letters
    assert model.predict([mixed])[0] == ["yy"]
    assert "".join(language_crf.words_of(mixed)) == mixed

    many = [made_up(random.Random(i).choice(["aa", "bb"]), 1 + i % 150, i) for i in range(300)] + [mixed, None, "", "aratikota nu"] * 3
    alone = [model.predict([text]) for text in many]
    order = random.Random(2).sample(range(len(many)), len(many))
    languages, scores = model.predict([many[i] for i in order])
    assert languages == [alone[i][0][0] for i in order]
    assert scores == pytest.approx([alone[i][1][0] for i in order], abs=1e-5)


def test_training_reads_whole_texts():
    # The only words that tell the made-up languages apart come after 5,000 common ones.
    common = " ".join(WORDS["aa"] * 1250)
    model = language_crf.fit([(f"{common} {'zuzo ' * 50}", "pp"), (f"{common} {'qiqe ' * 50}", "qq")])
    assert model.predict(["zuzo zuzo", "qiqe qiqe"])[0] == ["pp", "qq"]


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(3)
    emission, transition = draw.normal(size=(4, 1, 2)), draw.normal(size=(2, 2))
    chance, _ = language_crf.forward_backward(emission, transition)
    total, marginal = 0.0, np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        score = sum(emission[t, 0, y] for t, y in enumerate(path)) + sum(transition[a, b] for a, b in zip(path, path[1:], strict=False))
        total += np.exp(score)
        for t, y in enumerate(path):
            marginal[t, y] += np.exp(score)
    assert np.allclose(chance[:, 0], marginal / total)


def test_quality_model_tells_junk_from_prose():
    good = [made_up("aa", 40, i).capitalize() + "." for i in range(60)]
    junk = [" ".join(w + "%%%" for w in made_up("aa", 40, i).split()) for i in range(30)]
    junk += [" ".join([word] * 40) for word in WORDS["aa"]] * 5
    model = quality_svm.fit([(t, 1) for t in good[:50]] + [(t, 0) for t in junk[:45]])
    assert all(model.score(t) >= quality_svm.THRESHOLD for t in good[50:])
    assert all(model.score(t) < quality_svm.THRESHOLD for t in junk[45:])
    assert 0 <= model.score(None) <= 1
    assert 0 < quality_svm.fit([]).score("text") < 1
