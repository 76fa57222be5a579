import random
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import collocations as module
from rivulet.llm.collocations import PhraseKeys, collocations

# Rows are made up for the tests.
DOCS = "doc_id long, text string, lang string, phrase string, n string"


def by_brute_force(texts, min_count, top):
    counts, words = {}, Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                for i in range(len(found) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        often = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p in often:
            if any(len(q) > len(p) and 100 * f[q] >= 50 * f[p] and p in (q[:2], q[1:]) for q in often):
                continue
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(texts)], DOCS)
    return sorted(tuple(r) for r in collocations(docs, **options).collect())


def test_equals_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    pool = ["the", "The", "sea", "lion", "new", "york", "city", "é", "É", "ß", "a", "b c", " ", "𝒳"]
    marks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "!", "\x0b"]
    texts = [("".join(pick.choice(pool) + pick.choice(marks) for _ in range(pick.randint(0, 60))),
              pick.choice(["en", "en", "en", "de", None, "und", ""])) for _ in range(150)]
    texts += [(None, "en"), ("", "fr"), (" ,.\n", "fr"), ("sea lion " * 3000, "en")] + [texts[0]] * 12
    expected = by_brute_force(texts, 5, 40)
    assert len(expected) > 50
    assert found(spark, texts, min_count=5, top=40) == expected
    monkeypatch.setattr(module, "PART_CHARS", 7)
    many = module._Slice()
    many.add("sea lion " * 5 + "sea,lion")
    monkeypatch.undo()
    once = module._Slice()
    once.add("sea lion " * 5 + "sea,lion")
    assert many.row("en")["tokens"] == once.row("en")["tokens"]


def test_nothing_to_find(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, None), ("", "en"), ("one two three", "en")]) == []


@pytest.mark.parametrize("bits", [3, 21, 32])
def test_phrases_can_be_read_back(bits):
    pick = np.random.default_rng(1)
    tokens = pick.integers(0, min(2 ** bits, 9), 5000).astype(np.uint64)
    tokens[tokens > 5] += np.uint64(2 ** bits - 9 if bits > 3 else 0)
    tokens &= np.uint64(2 ** bits - 1)
    keys = PhraseKeys(bits)
    quotient, remainder, counts = keys.of_tokens(tokens)
    got = Counter(dict(zip(zip(*(w.tolist() for w in keys.words(quotient, remainder))), counts.tolist())))
    plain = tokens.tolist()
    want = Counter((0, a, b) for a, b in zip(plain, plain[1:]) if a and b)
    want += Counter(t for t in zip(plain, plain[1:], plain[2:]) if all(t))
    assert got == want
    assert (np.diff(quotient.astype(np.int64)) >= 0).all()


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10 ** 14 + 7, 10 ** 14 + 9, 10 ** 15 - 1), (10, 11, 10), (3, 7, 9)]
    rows = spark.createDataFrame(counts, "a long, l long, r long").select(module._score("a", "l", "r"))
    assert [r[0] for r in rows.collect()] == [10 ** 6 * a * a // (x * y) for a, x, y in counts]
