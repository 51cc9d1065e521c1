import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclebook.llm import near_dedup
from cyclebook.llm.components import connected_components
from cyclebook.llm.near_dedup import NearDuplicates, drop_near_duplicates, near_duplicate_groups


def shingle_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))}


def brute_force(rows):
    sets = {i: shingle_sets(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.mark.parametrize("block_rows", [5, 1024])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_dedup, "COLUMNS", 100)
    rng = random.Random(3)
    texts = ["", None, " \n", "One two", "one  two", "one two three", "ONE two three", "É two three", "é two three", "one"]
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([30, 120, 400]))]
        chain = base
        for step in range(8):
            chain = edited(rng, chain, max(1, len(base) // 60)).split()
            texts += [" ".join(chain), edited(rng, base, rng.randrange(0, 6)), " ".join(base).upper() + "\n" * (step % 2)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, component_id int, band string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, stays) in brute_force(rows).items() if stays}


@pytest.mark.parametrize(("percent", "rows"), [(85, 8), (80, 8), (80, 6), (50, 4), (100, 8)])
def test_pairs_at_the_threshold_share_a_band(percent, rows):
    params = NearDuplicates(percent=percent, rows=rows)
    assert (1 - (percent / 100) ** rows) ** params.bands < 1e-6


def test_signature_coordinates_agree_as_often_as_sets_overlap():
    first, turns = near_dedup._ring(NearDuplicates(), near_dedup.RING)
    a, b = (near_dedup.shingles(" ".join(f"w{i}" for i in range(s, s + 2_000)), 3) for s in (0, 500))
    agree = (near_dedup.signature(a, first, turns) == near_dedup.signature(b, first, turns)).mean()
    assert abs(agree - 1498 / 2498) < 0.1


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=30))
def test_components_equal_union_find(spark, links):
    group = list(range(26))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: g for i, g in enumerate(group) if g != i}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_sets_share_bands_only_with_similar_ones():
    params, rng = NearDuplicates(), np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (300_000, 300_000, 150_000)]
    keys = [set(near_dedup.band_keys(s, params)) for s in sets]
    assert not keys[0] & keys[1] and not keys[0] & keys[2] and not keys[1] & keys[2]
    assert keys[0] & set(near_dedup.band_keys(sets[0][:270_000], params))


@pytest.mark.parametrize("size", [8_191, 8_192, 9_000])
def test_sets_on_both_sides_of_the_large_ones_share_bands(size):
    hashes = np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64)
    assert set(near_dedup.band_keys(hashes, NearDuplicates())) & set(near_dedup.band_keys(hashes[:size * 86 // 100], NearDuplicates()))
