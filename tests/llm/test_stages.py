"""The stages of the corpus pipeline one by one, on texts made up for the tests, and the learner against a plain one."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from snapboard.llm import toxicity
from snapboard.llm.words import text_blocks

SCHEMA = "doc_id long, text string, source string, n_chars long, toxicity string, score int, N_Lines string, n_lines_ int, n_words string, items int, leaks string, place int"


def row(doc_id, text):
    return (doc_id, text, "s", None if text is None else len(text), "own", 1, "lines", 2, "words", 3, "leaks", 4)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for 300 texts, of which a third hold a made-up bad word, and one benchmark item."""
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", "one two three four five six seven eight nine ten eleven")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    return [row(i, " ".join(rng.choices(words, k=30) + ["badword"] * (i % 3 == 0))) for i in range(300)]


def test_toxic_documents_go(spark, folder):
    docs = [*texts(), row(400, None), row(401, ""), row(None, "w1 w2")]
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(docs, SCHEMA), folder)
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(doc) for doc in docs if "badword" not in (doc[1] or ""))


def test_boilerplate_lines_go(spark, folder):
    docs = [row(i, f"own {i}\n The SAME line\nend {i}") for i in range(12)] + [row(20, None), row(21, ""), row(22, "the same line")]
    kept = {r.doc_id: r for r in corpus_pipeline.drop_boilerplate(spark, spark.createDataFrame(docs, SCHEMA), folder).collect()}
    assert len(kept) == len(docs)
    assert {kept[i].text for i in range(12)} == {f"own {i}\nend {i}" for i in range(12)} and not kept[22].text
    assert tuple(kept[3])[3:] == (len(kept[3].text), *row(0, "")[4:])


def test_leaked_documents_go(spark, folder):
    docs = [row(1, "so one two three four five six seven eight nine TEN"), row(2, "one two three"), row(3, None), row(4, "")]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(docs, SCHEMA), folder).collect()
    assert sorted(map(tuple, kept)) == docs[1:]


def test_every_stage_takes_an_empty_table(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_weights_equal_a_plain_learner(spark):
    """FTRL-proximal with a dictionary for each coordinate, over the same order of examples."""
    docs = [(doc[0], doc[1]) for doc in texts()]
    frame = spark.createDataFrame([*docs, docs[5], docs[6]], "doc_id long, text string").repartition(4)
    rates = toxicity.Rates(passes=3, l1=0.5)
    features, weights = toxicity.train(frame, spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in docs], "doc_id long, toxic int"), rates=rates, max_examples=200)
    order = [r.doc_id for r in spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "xxhash64(doc_id) h").orderBy("h").limit(200).collect()]
    z, n = {}, {}

    def weight(f):
        if abs(z.get(f, 0.0)) <= rates.l1:
            return 0.0
        return -(z[f] - math.copysign(rates.l1, z[f])) / ((rates.beta + math.sqrt(n[f])) / rates.alpha + rates.l2)

    for doc_id in order * rates.passes:
        (_, data, bounds), = text_blocks(pa.array([docs[doc_id][1]]))
        own = {0, *toxicity.features(data, bounds)[1].tolist()}
        now = {f: weight(f) for f in own}
        step = 1 / (1 + math.exp(-sum(now.values()))) - (doc_id % 3 == 0)
        for f in own:
            before = n.get(f, 0.0)
            n[f] = before + step * step
            z[f] = z.get(f, 0.0) + step - (math.sqrt(n[f]) - math.sqrt(before)) / rates.alpha * now[f]
    want = {f: weight(f) for f in z if weight(f)}
    assert want.keys() == set(features.tolist())
    assert all(math.isclose(want[f], w, rel_tol=1e-6, abs_tol=1e-9) for f, w in zip(features.tolist(), weights.tolist()))
