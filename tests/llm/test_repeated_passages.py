"""Anchors, alignments and passages of two texts, compared with plain searches."""

import numpy as np
import pytest

from studgrid.llm import repeated_passages as rp


def runs(words):
    """The numbers of all word runs of a text given as numbers below 100."""
    return np.array([sum(w * 100**k for k, w in enumerate(words[i:i + rp.ANCHOR])) for i in range(len(words) - rp.ANCHOR + 1)], np.uint64)


def index(words):
    found = runs(words)
    order = np.argsort(found, kind="stable")
    return found[order], order


def plain_anchors(first, own):
    same = lambda i, j: 0 <= i < len(own) and 0 <= j < len(first) and own[i] == first[j]
    out = []
    for i in range(len(own)):
        for j in range(len(first)):
            n = 0
            while same(i + n, j + n):
                n += 1
            if n >= rp.ANCHOR and not same(i - 1, j - 1):
                out.append((i, j, n))
    return out


@pytest.mark.parametrize("block", [1, 7, 2**20])
@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_anchors_are_all_longest_equal_stretches(monkeypatch, block, kinds):
    monkeypatch.setattr(rp, "MEETINGS", block)
    random = np.random.default_rng(kinds)
    for size in (5, 6, 40, 70):
        first, own = random.integers(0, kinds, size).tolist(), random.integers(0, kinds, 45).tolist()
        assert rp.anchors(index(first), runs(own)) == plain_anchors(first, own)
    assert rp.anchors(index([]), runs([1] * 9)) == rp.anchors(index([1] * 9), runs([])) == []


def test_alignment_equals_the_table_of_all_prefixes():
    random = np.random.default_rng(3)
    for n, m in ((0, 5), (5, 0), (1, 1), (30, 90), (200, 150)):
        a, b = random.integers(0, 6, n), random.integers(0, 6, m)
        best = np.zeros((n + 1, m + 1), int)
        for i in range(n):
            for j in range(m):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert rp._aligned(a, b) == best[-1, -1]


def texts(spark, *rows):
    return spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")


def words(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_a_passage_is_found_though_its_halves_come_earlier_in_the_other_order(spark):
    half, other = words("h", 30), words("o", 30)
    first = other + words("a", 20) + half + words("b", 20) + half + other + words("c", 10)
    own = words("x", 15) + half + other + words("y", 15)
    found = rp.repeated_passages(texts(spark, first, own)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 15, 75, 100, 160, 60)]


def test_words_in_long_gaps_count(spark):
    left, right, kept = words("l", 200), words("r", 200), words("k", 25)
    gap = lambda name: [w for k in kept for w in (k, f"{name}{k}1", f"{name}{k}2", f"{name}{k}3")]
    found = rp.repeated_passages(texts(spark, left + gap("a") + right, left + gap("b") + right)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 500, 0, 500, 425)]


def test_a_text_that_repeats_one_line_has_one_passage(spark):
    line = words("w", 9)
    found = rp.repeated_passages(texts(spark, line * 300, ["new"] + line * 200)).collect()
    assert len(found) == 1 and found[0].stop - found[0].start == found[0].matched == 1800
