"""Spelling variants against edit distances of all pairs."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, own in near.items():
        best = min(own, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 10 * counts[a] else None
    rows = set()
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        rows.add((a, form[a], root, counts[a], len(near[a]), counts.get(form[a])))
    return rows


@pytest.mark.parametrize("tile", [3, 32])
def test_variants_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    monkeypatch.setattr(spelling_variants, "TILES", 2)
    monkeypatch.setattr(spelling_variants, "WORDS", 300)
    rng = random.Random(3)
    words = {"aaaaaaa": 4000, "aaaaaaaa": 40000, "aaaaaab": 40, "aaaaabb": 3, "世界世界世界a": 50, "世界世界世界b": 2, "x": 9, "y": 100, "xy": 1000, "n" * 70: 2, "n" * 71: 30, "n" * 40 + "m" + "n" * 30: 2}
    for _ in range(150):
        word = "".join(rng.choices("abcß", k=rng.randint(5, 12)))
        words[word] = rng.choice([5, 200, 3000])
        for _ in range(4):
            at = rng.randrange(len(word))
            words.setdefault(word[:at] + rng.choice(["", "a", "é" + word[at]]) + word[at + 1:], rng.choice([1, 2, 20, 200]))
    rows = [(w, n, 7) for w, n in words.items()] + [(None, 5, 7), ("", 5, 7)]
    found = spelling_variants.group_spellings(spark.createDataFrame(rows, "word string, n long, bucket int"))
    assert {tuple(r) for r in found.collect()} == brute_force(words)


def test_words_of_texts(spark):
    # made-up texts
    texts = ["Straße ÀBCDEFG àbcdefg Àbcdefg-ABCDEFGH", None, "", "abcdefgh 1abcdef abcdefg", "a" * 50000 + " abcdefg", "a" * 50000]
    found = spelling_variants.count_words(spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int"))
    counts = Counter("".join(c.lower() if c < "[" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {(r.word, r.n) for r in found.collect()} == {(w, n) for w, n in counts.items() if n > 1 and len(w) > 6}
    nothing = spelling_variants.count_words(spark.createDataFrame([], "text string"))
    assert spelling_variants.group_spellings(nothing).count() == 0
