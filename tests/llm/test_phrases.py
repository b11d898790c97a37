"""Phrase mining equals a count in plain Python, and filters give back what went in."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quaystone.llm.phrases import add_up, find_collocations, pack_filter, permute, unpack_filter, weakest_cuts


def _brute_force(rows, min_count: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (i, j) != (0, len(p)) and f[p[i:j]] == a}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("lanes, part_bits", [(1, 0), (2, 4), (5, 7)])
def test_filters_give_back_keys_and_counts(lanes, part_bits):
    rng = np.random.default_rng(lanes)
    for size in (1, 2, 3, 700):
        phrases = rng.integers(0, 2**64, (lanes, size), dtype=np.uint64)
        phrases[0] &= np.uint64(2 ** (64 - part_bits) - 1)
        keys, n = add_up(phrases, rng.integers(1, 1000, size))
        found = unpack_filter(pack_filter(keys, n, part_bits), 0, part_bits)
        assert (found[0] == keys).all() and (found[1] == n).all()
        assert (permute(permute(phrases)) == phrases).all()


def test_keys_that_share_their_first_number_stay_apart():
    keys = np.array([[5, 5, 5, 1], [2, 3, 2, 9]], np.uint64)
    found, n = add_up(keys, np.array([1, 10, 100, 1000]))
    assert dict(zip(zip(*found.tolist()), n.tolist())) == {(1, 9): 1000, (5, 2): 101, (5, 3): 10}


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(4)
    vocabulary = ["The", "cat", "sat", "on", "a", "mat", "new", "York", "émile", "日本", "x.y", "tail"]
    fixed = ["New York city", "the cat sat on a mat", "日本 émile\tA"]
    texts = [" ".join(rng.choice(fixed if rng.random() < 0.3 else vocabulary) + rng.choice(["", "", "", ",", "\n"])
                      for _ in range(60)) for _ in range(80)]
    rows = [(t, rng.choice(["en", "en", "de", None, "und"])) for t in texts]
    rows += [(None, "en"), ("", "en"), ("...", "fr"), rows[0], rows[0], ("copy that now " * 300, "en")]
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, words string")
    for min_count, top in ((20, 2000), (5, 7)):
        found = sorted(map(tuple, find_collocations(table, min_count, top).collect()))
        assert found == _brute_force(rows, min_count, top)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**12 + 7, 10**17 + 3, 10**13 + 9, 3 * 10**12 + 1
    counts = spark.createDataFrame([([1], l), ([2], r)], "words array<long>, f long")
    phrase = spark.createDataFrame([([1, 2], a, n, "en")], "words array<long>, a long, n long, lang string")
    assert weakest_cuts(phrase, counts).first()["score"] == 1000 * a * n // (l * r)


def test_empty_table_has_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
