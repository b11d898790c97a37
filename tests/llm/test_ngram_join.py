"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from quaystone.llm.components import connected_components
from quaystone.llm.ngram_join import PrefixTree, may_link, near_duplicate_groups


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def expected(texts: dict) -> dict:
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def near_copies(prose) -> dict:
    rng, texts = random.Random(3), {0: None, 1: "", 2: " \n ", 3: "One two", 4: "one  TWO", 5: "one two three"}
    for family in range(4):
        base = prose(family, 120).split()
        for copy in range(12):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
            texts[100 * (family + 1) + copy] = " ".join(words)
    shared = prose(50, 60)
    texts |= {1000 + i: f"{prose(100 + i, 100)} {shared}" for i in range(20)}
    return texts


def test_groups_equal_a_comparison_of_all_pairs(table, prose):
    texts = near_copies(prose)
    for cell in (1_000_000, 300):  # the second cuts every family into several chunks
        rows = near_duplicate_groups(table(texts), cell_shingles=cell).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)


def test_repeated_rows_missing_ids_and_an_empty_table(table):
    rows = near_duplicate_groups(table([(5, "a b c"), (5, "a b c"), (None, "a b c"), (7, "A b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows if r.doc_id) == [(5, 5), (5, 5), (7, 5)]
    assert len(rows) == 4
    assert near_duplicate_groups(table([])).collect() == []


def test_tree_and_parity_lose_no_link():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(6):
        base = rng.choice(10 ** 6, rng.integers(5, 300), replace=False)
        for _ in range(8):
            sets.append(np.unique(np.append(rng.permutation(base)[rng.integers(0, len(base) // 6 + 1):],
                                            rng.integers(0, 10 ** 6, 3))).astype(np.uint64))
    linked = {(i, j) for i in range(len(sets)) for j in range(i) if
              100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}

    def groups(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            group = [group[i] if g == group[j] else g for g in group]
        return {tuple(k for k, g in enumerate(group) if g == x) for x in group}

    from quaystone.llm.ngram_join import _parity

    found = PrefixTree(sets).links(80)
    assert groups(found) == groups(linked)
    assert {tuple(sorted(p, reverse=True)) for p in found} <= linked
    keep = may_link(np.array([len(s) for s in sets]), [_parity(s) for s in sets], 80)
    assert all(keep[i] and keep[j] for i, j in linked)


def test_tree_finds_a_set_that_another_one_extends():
    for size, changed in ((32, 3), (64, 7), (128, 14)):
        base = np.arange(1000, 1000 + size)
        extended, edited = np.append(base, [5000, 5001]), np.append(np.arange(changed), base[:-changed])
        found = PrefixTree([x.astype(np.uint64) for x in (base, extended, edited)]).links(80)
        assert {tuple(sorted(pair)) for pair in found} == {(0, 1), (0, 2)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
