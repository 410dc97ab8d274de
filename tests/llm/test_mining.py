"""Phrases, clusters and fingerprints against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapboard.llm import phrases
from snapboard.llm.centroids import LARGEST, cluster
from snapboard.llm.fingerprints import PARTS, as_hex, distance, likeness, near_fingerprints, with_fingerprint
from snapboard.llm.phrases import collocations

DOCUMENTS = "lang string, text string, phrase string, n int, `group` string"


def plain_collocations(rows, top, least, most_words=5):
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, min(len(own), i + most_words) + 1))
    out = []
    for lang, count in counts.items():
        found = {phrase for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = {q[i:j] for q in found for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and count[q] >= count[q[i:j]]}
        scored = []
        for phrase in found - inside:
            a, n = count[phrase], words[lang]
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations(spark, monkeypatch):
    rng = random.Random(3)
    words = ["a", "A", "b", "é", "Ω\x00", "word", "x-y", "c"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\n", "  "]) for _ in range(n))
    rows = [(lang, text(rng.randint(1, 60))) for lang in ("en", "de", None, "und") for _ in range(15)]
    rows += [(None, None), ("en", ""), ("en", " .\n"), ("xx", None), ("", "b b b b b b b b"), ("en", text(20000)), *[("de", "one two three four five six seven")] * 9]
    documents = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], DOCUMENTS).repartition(3)
    for top, least in ((5, 4), (1000, 2)):
        assert sorted(map(tuple, collocations(documents, top, least).collect())) == plain_collocations(rows, top, least)
    # a full bitmap, by which all rare pairs seem frequent, changes nothing
    monkeypatch.setattr(phrases, "frequent_grams", lambda *_: np.full(1 << phrases.MAP_BITS - 3, 255, np.uint8))
    assert sorted(map(tuple, collocations(documents, 1000, 4).collect())) == plain_collocations(rows, 1000, 4)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []
    assert collocations(spark.createDataFrame([("en", None, None, None, None), (None, "a b", None, None, None)], DOCUMENTS)).collect() == []


def plain_clusters(vectors, k, rounds, seed=1):
    name = lambda i: "~" if i is None else hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    centroids = [list(vector) for _, vector in sorted(vectors, key=lambda row: (name(row[0]), row[1]))[:k]]
    for last in [False] * rounds + [True]:
        nearest = [min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids)) for _, vector in vectors]
        if last:
            return sorted(((i, number, d) for (i, _), (d, number) in zip(vectors, nearest)), key=str), centroids
        for number in range(len(centroids)):
            own = [vector for (_, vector), (_, found) in zip(vectors, nearest) if found == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]


@pytest.mark.parametrize("k, rounds", [(4, 3), (1, 1), (9, 0), (500, 2)])
def test_clusters(spark, k, rounds):
    rng = random.Random(k)
    vectors = [(i, [rng.randint(-3, 3) * (5 + i % 3) for _ in range(6)]) for i in range(120)]
    vectors += [vectors[0]] * 60 + [(7, [1] * 6), (None, [2] * 6), (-5, [0] * 6), (200, [LARGEST - 1] * 6)]
    found, centroids = cluster(spark.createDataFrame(vectors, "vec_id long, vector array<long>").repartition(3), k, rounds)
    want, want_centroids = plain_clusters(vectors, k, rounds)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert centroids.tolist() == want_centroids


def test_clusters_of_nothing(spark):
    found, centroids = cluster(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert found.collect() == [] and len(centroids) == 0


def test_fingerprints(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(3000)]
    base = [rng.choice(words) for _ in range(400)]
    half = base[:200] + [rng.choice(words) for _ in range(200)]
    other = [rng.choice(words) for _ in range(400)]
    texts = {"base": base, "again": base, "case": [" ".join(base).upper().replace("É", "é")], "half": half, "other": other, "one": ["word"], "long": [*base * 300, "end"]}
    rows = [(name, " ".join(own), 1) for name, own in texts.items()] + [("null", None, 1), ("empty", "", 1), ("blank", " \n", 1)]
    made = with_fingerprint(spark.createDataFrame(rows, "name string, text string, fingerprint int").repartition(2))
    assert made.columns == ["name", "text", "fingerprint"]
    found = {row.name: row for row in made.select("name", "fingerprint", as_hex("fingerprint").alias("hex")).collect()}
    assert found["base"].hex == found["again"].hex == found["case"].hex and len(found["base"].hex) == 64
    assert {found[name].hex for name in ("null", "empty", "blank")} == {"0" * 64} and found["one"].hex != "0" * 64
    pairs = made.alias("a").join(made.alias("b"), F.col("a.name") == "base").select("b.name", likeness("a.fingerprint", "b.fingerprint").alias("like"))
    like = {name: value for name, value in pairs.collect()}
    assert like["again"] == 1 and like["long"] > 0.95 and 0.35 < like["half"] < 0.65 and like["other"] < 0.25
    assert with_fingerprint(made.limit(0)).collect() == []


@pytest.mark.parametrize("radius", [0, 7, 12, 20])
def test_near_fingerprints(spark, radius):
    rng = np.random.default_rng(radius)
    bits = rng.integers(0, 2, (40, 64 * PARTS), np.uint8)
    near = np.repeat(bits, 6, axis=0)
    for row in near:
        row[rng.choice(64 * PARTS, rng.integers(0, 2 * radius + 2), replace=False)] ^= 1
    rows = [row.tolist() for row in np.packbits(np.concatenate([bits, near]), axis=1).view(np.int64)]
    table = lambda some: spark.createDataFrame([(row,) for row in [*some, some[0], None]], "fingerprint array<long>")
    found = near_fingerprints(table(rows), table(rows[:40]), radius).collect()
    apart = lambda a, b: sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b))
    want = {(tuple(a), tuple(b)): apart(a, b) for a in rows[:40] for b in rows if apart(a, b) <= radius}
    assert len(found) == len(want) and {(tuple(row.query), tuple(row.found)): row.distance for row in found} == want
    measured = table(rows[:1]).select(distance("fingerprint", "fingerprint").alias("d")).first()
    assert measured.d == 0
