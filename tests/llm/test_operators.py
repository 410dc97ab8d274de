"""The text operators against plain Python, on small texts made up for the tests.

The texts include null, empty and blank ones, one much longer than the others, exact and near copies, and
shared passages; the table has further columns that clash with the operators' own.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from snapboard.llm import domain_scores, nearest_vectors, toxicity
from snapboard.llm.leaked_passages import find_leaks
from snapboard.llm.mixture import draw, mixed_texts, number_rows, source_targets, with_sizes
from snapboard.llm.near_copies import near_copy_groups
from snapboard.llm.nearest_vectors import nearest, search_block, whole_vectors
from snapboard.llm.perspectives import rotate
from snapboard.llm.piece_counts import END, PieceCounter, count_pieces
from snapboard.llm.queries import source_mixture
from snapboard.llm.repeated_lines import drop_repeated_lines
from snapboard.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, source string, n_lines string, count int"
SPACE = " \t\n\v\f\r"


def lowered(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdéßΩXY") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    shared, base = prose(30), prose(80)
    out = [None, "", " \n\t", "one", "One", "a b c", "\n\n"]
    out += [prose(rng.randint(1, 60)) for _ in range(30)] + [prose(4000)]
    out += [prose(20) + shared + prose(20) for _ in range(12)] + [base] * 4
    out += [" ".join(w if rng.random() > 0.03 else "new" + w for w in base.split(" ")) for _ in range(15)]
    return [f"{t}\n Common LINE {i % 2}\t" if t and i % 3 == 0 else t for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, [None, "a", "b", "é"][i % 4], "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_lines(documents, texts):
    key = lambda line: lowered(line.strip(SPACE))
    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} - {""})
    assert max(counts.values()) >= 10
    rows = drop_repeated_lines(documents, 10, batches=5, fanout=2).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < 10]
        assert ((row.text or ""), row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_leaks(spark, documents, texts):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[40][-150:]), (2, "ONE"), (3, None), (4, "--"), (None, "a, b"), (2, "one")]
    found = find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = defaultdict(set)
    for item, text in items:
        own = word.findall(lowered(text or ""))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    assert len(found) == len(texts) and any(row.items for row in found)
    for row in found:
        text = texts[row.doc_id] or ""
        own, hit, having = word.findall(lowered(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    having |= ids
        assert (row.n_words, sum(x.words for x in row.leaks), set(row.items)) == (len(own), len(hit), having - {None})
        for leak in row.leaks:  # offsets point at the same words in the original
            assert word.findall(lowered(text.encode()[leak.start:leak.end].decode())) == own[leak.first:leak.first + leak.words]


def test_near_copies(documents, texts):
    sets = []
    for text in texts:
        own = re.findall(f"[^{SPACE}]+", lowered(text or ""))
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_copy_groups(documents).collect()}
    assert len(set(root)) < len(root) - 8
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("sizes", [{}, {"name_bytes": 0}, {"name_bytes": 1000}])
def test_repeated_passages(documents, texts, sizes):
    """The same passages go, whichever names are too large for one task."""
    first = {}
    rows = {row.doc_id: row for row in drop_repeated_passages(documents, **sizes).collect()}
    assert len(rows) == len(texts) and sum(len(row.removed) for row in rows.values()) > 20
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = True
        assert bytes(rows[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(x.end - x.start for x in rows[i].removed) == gone.sum()


def test_mixture(documents, texts):
    documents = number_rows(documents)
    sized = with_sizes(documents).cache()
    targets = source_targets(sized, (5, 2, 1), share=1.5, most=2).cache()
    rows = {row.source: row for row in targets.collect()}
    assert sum(row.target for row in rows.values()) == pytest.approx(1.5 * sum(row.source_size for row in rows.values()))
    picks = draw(sized, targets)
    taken = {row.source: row.total for row in picks.join(sized, "doc_id").groupBy("source").agg({"taken": "sum"}).toDF("source", "total").collect()}
    assert all(abs(taken[name] - row.target) <= 1 for name, row in rows.items())
    assert sorted(picks.collect()) == sorted(draw(sized, targets).collect())
    mixed = mixed_texts(documents, picks).collect()
    assert all(len(re.findall(f"[^{SPACE}]+", row.text)) == row.taken for row in mixed)


def test_mixture_takes_rows_with_null_and_repeated_ids(spark, tmp_path):
    rows = [(None if i % 3 == 0 else i % 7, f"{'word ' * (i + 1)}", "ab"[i % 2]) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = source_mixture(spark, str(tmp_path)).collect()
    assert sorted(row.size for row in found) == list(range(1, 41))
    assert all(row.taken <= 2 * row.size for row in found)
    for of in {row.source_size for row in found}:
        own = [row for row in found if row.source_size == of]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), "").collect()
    assert sum(len(row.text.split()) for row in mixed) == sum(row.taken for row in found)
    assert any(row.doc_id is None for row in mixed)


def test_near_copy_stage_keeps_one_row_of_each_id(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "other words"), (None, "no id"), (None, "no id"), (3, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[2:5]]))


def test_nearest_vectors_with_repeated_rows(spark):
    rows = [(1, [3, 1])] * 10 + [(2, [1, 1])] * 2 + [(3, [2, 0]), (4, [0, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(map(tuple, nearest(vectors, vectors.where("vec_id < 3"), k=3).collect()))
    assert found == [(1, 1, 3, 6), (1, 2, 2, 4), (1, 3, 4, 1), (2, 1, 1, 4), (2, 2, 3, 2), (2, 3, 4, 1)]
    same = np.ones((10, 2), np.int64)
    assert list(search_block(same[:1], np.array([1]), same, np.array([1] * 8 + [5, 6]), 5)) == [(1, 5, 2), (1, 6, 2)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [9.0])]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    matrix = np.floor(256 * np.array([x for _, x in rows], np.float32).astype(float)).astype(int)
    wanted = []
    for i in range(0, 300, 50):
        order = [j for j in np.lexsort((np.arange(300), -(matrix @ matrix[i]))) if j != i][:5]
        wanted += [(i, n + 1, int(j), int(matrix[j] @ matrix[i])) for n, j in enumerate(order)]
    assert sorted(map(tuple, nearest(vectors, vectors.where("vec_id % 50 = 0 and vec_id < 900")).collect())) == wanted


def test_queries_of_nearest_vectors_are_not_broadcast(spark, monkeypatch, capsys, tmp_path):
    for name, value in {"BLOCK": 16, "BLOCKS": 4, "COMPONENTS": 200, "BOUNDS": 90}.items():
        monkeypatch.setattr(nearest_vectors, name, value)
    matrix = np.random.default_rng(5).integers(-99, 99, (300, 4))
    spark.createDataFrame([(i, row) for i, row in enumerate(matrix.tolist())], "vec_id long, vector array<long>").write.parquet(f"{tmp_path}/vectors")
    vectors = spark.read.parquet(f"{tmp_path}/vectors")  # Spark knows that this table is small
    found = nearest(vectors, vectors.where("vec_id % 10 = 0"), k=2)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    wanted = []
    for i in range(0, 300, 10):
        order = [j for j in np.lexsort((np.arange(300), -(matrix @ matrix[i]))) if j != i][:2]
        wanted += [(i, n + 1, int(j), int(matrix[j] @ matrix[i])) for n, j in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == wanted


def test_perspectives(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|x"), (1, 2, "bob", None), (1, 3, "ann", "bye"), (2, 0, "system", "alone"), (None, 0, "ann", "x")]
    turns += [(3, i, "ab"[i % 2], str(i)) for i in range(2000)]
    rows = rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "speaker", "segment").collect()
    short = {row.speaker: row for row in rows if row.conv_id == 1}
    assert short["bob"].rendered == "<|system|>\nrules\n<|user ann|>\nhi < |x\n<|assistant|>\n\n<|user ann|>\nbye\n"
    spans = lambda row: [row.rendered[x.start:x.start + x.length] for x in row.trained]
    assert spans(short["ann"]) == ["hi < |x\n", "bye\n"] and {row.conv_id for row in rows} == {1, 3}
    assert "".join(x for row in rows if (row.conv_id, row.speaker) == (3, "a") for x in spans(row)) == "".join(f"{i}\n" for i in range(0, 2000, 2))


def test_piece_counts(spark, documents):
    rng = random.Random(2)
    letters = [bytes([b]) for b in b"abc"]
    pieces = {(*w, *end) for w in letters for end in ((), (END,))} | {tuple(rng.choice(b"abc") for _ in range(rng.randint(2, 5))) + rng.choice([(), (END,)]) for _ in range(60)}
    counter = PieceCounter(pieces)
    for _ in range(3000):
        rest, n = tuple(rng.choice(b"abc") for _ in range(rng.randint(1, 15))) + (END,), 0
        word = bytes(rest[:-1])
        while rest:
            size = max((len(p) for p in pieces if rest[:len(p)] == p), default=0)
            if not size:
                n = n if rest == (END,) else 1
                break
            rest, n = rest[size:], n + 1
        assert counter.count(word) == n
    # every byte with and without the mark, as in a public vocabulary, and a longer piece without it
    counter = PieceCounter([(b, *end) for b in range(256) for end in ((), (END,))] + [tuple("ür".encode())])
    assert [counter.count(word.encode()) for word in ("für", "fü", "ür", "f")] == [2, 3, 1, 1]
    assert PieceCounter([(97,), (97, 98, 99)]).count(b"ab") == 1 and PieceCounter([(97,), (97, 97, 99)]).count(b"aaa") == 3
    assert count_pieces(documents, pieces).where("text is null or text = ''").agg({"n_pieces": "sum"}).first()[0] == 0


def test_models_tell_held_out_texts_apart(spark):
    """Made-up texts: a label holds for those with one of two marked words."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        own = [f"w{rng.randint(0, 80)}" for _ in range(25)]
        if i % 3 == 0:
            own[rng.randint(0, 24)] = rng.choice(["bad", "worse"])
        rows.append((i, " ".join(own), int(i % 3 == 0)))
    rows += [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(table, table.where("doc_id < 400"), "label")
    scored = {row.doc_id: row.score for row in toxicity.score(table, model).collect()}
    assert len(scored) == 602 and scored[900] == scored[901]
    assert np.mean([(scored[i] >= 0.5) == (i % 3 == 0) for i in range(400, 600)]) > 0.95
    models = domain_scores.fit(table.selectExpr("text", "label = 1 and doc_id < 400 as good"), "good")
    difference = {row.doc_id: row.difference for row in domain_scores.score(table, models).collect()}
    assert difference[900] is None and difference[901] is None
    mean = lambda keep: np.mean([difference[i] for i in range(400, 600) if (i % 3 == 0) == keep])
    assert mean(True) < mean(False)


def test_domain_scores_count_every_word_and_pair(spark, documents, texts):
    """Rare words and pairs count like frequent ones, whichever of them the tasks hold."""
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = [word.findall(lowered(text or "")) for text in texts]
    ring = lambda words: list(zip([None, *words], [*words, None]))
    single, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, words in enumerate(own):
        for side in ([0, 1] if i % 2 else [1]):
            if words:
                single[side].update([None, *words])
                pairs[side].update(ring(words))
    distinct = len(single[1]) + 1

    def loss(side, before, w):
        alone = (single[side][w] + 1) / (single[side].total() + distinct)
        n = max(pairs[side][before, w], side)  # a new pair counts as found once in the background
        return -0.4 * np.log(alone) - 0.6 * np.log((n + 0.01) / (single[side][before] + 0.01 * distinct))

    new = "neverseen " + " ".join(own[20])
    more = documents.select("doc_id", "text").union(spark.createDataFrame([(None, new), (None, new)], "doc_id long, text string"))
    more = more.selectExpr("*", "'own' as text_id", "'own' as more", "'own' as key", "'own' as of", "'own' as others", "'own' as n_words")
    for held in (0, 40, 1 << 20):
        models = domain_scores.fit(documents.selectExpr("text", "doc_id % 2 = 1 as good"), "good", **{"held": held} if held < 1 << 20 else {})
        rows = domain_scores.score(more, models).collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            words = word.findall(new) if row.doc_id is None else own[row.doc_id]
            assert row.n_words == len(words) and {row.text_id, row.more, row.key, row.of, row.others} == {"own"}
            for side, got in enumerate((row.target_loss, row.background_loss)):
                assert got == (pytest.approx(np.mean([loss(side, a, b) for a, b in ring(words)])) if words else None)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    sized = with_sizes(none)
    frames = [drop_repeated_lines(none), near_copy_groups(none), drop_repeated_passages(none), draw(sized, source_targets(sized, (1,), 1.5, 2))]
    model = toxicity.train(none, none.selectExpr("doc_id", "count as toxic"))
    frames += [domain_scores.score(none, domain_scores.fit(none.selectExpr("text", "true as good"), "good"))]
    frames += [toxicity.score(none, model), find_leaks(documents, spark.createDataFrame([], "item_id long, text string")).where("size(leaks) > 0")]
    assert [frame.count() for frame in frames] == [0] * len(frames)
