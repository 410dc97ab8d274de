"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)``, with the documents that the one before it kept and the
folder of the other tables, and returns the documents that it keeps. All but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapboard.llm import toxicity
from snapboard.llm.frames import free_name, join_side, set_aside
from snapboard.llm.leaked_passages import find_leaks
from snapboard.llm.mixture import draw, mixed_texts, number_rows, source_targets, with_sizes
from snapboard.llm.near_copies import near_copy_groups
from snapboard.llm.queries import SOURCE_WEIGHTS, held_out, table
from snapboard.llm.repeated_lines import drop_repeated_lines
from snapboard.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    name = free_name("toxicity", docs)
    return toxicity.score(docs, model, name).where(F.col(name) < 0.5).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines found in ten documents or more go; the documents stay."""
    docs, own = set_aside(docs, "n_lines", "n_dropped")
    kept = drop_repeated_lines(docs, min_documents=10)
    return kept.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the least doc_id stays.

    Rows that share a doc_id are one document, and the one with the least text stays. Rows without a doc_id all stay.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        row = F.struct("text", *[name for name in docs.columns if name != "text"])
        once = docs.join(join_side(repeated), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row")).select("row.*")
        docs = docs.join(join_side(repeated), "doc_id", "left_anti").select(*docs.columns).union(once.select(*docs.columns))
    copies = stored(near_copy_groups(docs).where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a passage of a benchmark item go."""
    docs, own = set_aside(docs, "n_words", "leaks", "items")
    return find_leaks(docs, table(spark, folder, "benchmark")).where(F.size("leaks") == 0).select(*own)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks, with their output shard and place in it."""
    docs = number_rows(docs)
    sized = stored(with_sizes(docs), "document-sizes")
    targets = stored(source_targets(sized, SOURCE_WEIGHTS, share=1.5, most=2), "source-targets")
    return mixed_texts(docs, draw(sized, targets))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each one's result written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
