"""The text operators applied to whole stored tables.

Every function takes ``(spark, folder)`` and returns a DataFrame; the folder holds
``documents.parquet`` and the other tables that the function names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapboard.llm import centroids
from snapboard.llm import domain_scores as domain
from snapboard.llm import toxicity
from snapboard.llm.frames import join_side
from snapboard.llm.leaked_passages import find_leaks
from snapboard.llm.mixture import ROW, draw, source_targets, with_sizes
from snapboard.llm.near_copies import near_copy_groups
from snapboard.llm.nearest_vectors import nearest, whole_vectors
from snapboard.llm.perspectives import rotate
from snapboard.llm.phrases import collocations
from snapboard.llm.piece_counts import count_pieces, read_vocabulary
from snapboard.llm.repeated_lines import drop_repeated_lines
from snapboard.llm.repeated_passages import drop_repeated_passages
from snapboard.session import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, kept from every fit."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and a verdict for every document.

    The model learns from labelled documents outside the held-out fifth.
    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5).
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score(documents, model).drop("text")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines found in ten documents or more.

    Columns: doc_id, n_lines (before), n_dropped, kept_sha256 (of the remaining text).
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(documents, min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain ten words in a row of a benchmark item, or the whole of a shorter one.

    Columns: doc_id, n_words, n_hit (words inside such passages), n_items, items_sha256 (of
    their ids, sorted as strings and joined by commas), contaminated.
    """
    found = find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda total, leak: total + leak["words"])
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


#: The sources' weights, repeated over the sources in order.
SOURCE_WEIGHTS = (5, 2, 1)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document.

    The mix has 1.5 times the words of all documents, and no source more than twice. Each row is
    a document of its own, also if its doc_id is null or repeated.
    Columns: doc_id, size, source_size, target (of its source), taken (repeats counted).
    """
    sized = stored(with_sizes(table(spark, folder, "documents")), "document-sizes")
    targets = stored(source_targets(sized, SOURCE_WEIGHTS, share=1.5, most=2), "source-targets")
    taken = draw(sized, targets).groupBy(ROW).agg(F.sum("taken").alias("taken"))
    return (
        sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .join(taken, ROW, "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every 50th vector.

    Components count as floor(256 x). Columns: query_id, rank, vec_id, score.
    """
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumn("rank", F.col("rank").cast("int"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document resembles those labelled as good than all documents.

    Good documents of the held-out fifth don't count towards the target.
    Columns: doc_id, held_out, n_words, target_loss, background_loss, difference.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    good = table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out()).select(F.col("doc_id").alias("good_id")).distinct()
    good = join_side(stored(good, "good-documents"))
    texts = documents.join(good, F.col("doc_id") == F.col("good_id"), "left").select("text", F.col("good_id").isNotNull().alias("good"))
    scored = domain.score(documents, domain.fit(texts, "good")).drop("text")
    return scored.withColumn("held_out", held_out())


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example for each of its participants.

    Columns: conv_id, speaker, segment, n_turns, rendered, trained (spans of the speaker's words).
    """
    return rotate(table(spark, folder, "conversations"))


def piece_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The number of word-pieces of every document under a public tokenizer's vocabulary.

    ``vocabulary`` is the path of its JSON file, by default the one in the folder that
    the environment variable TOKENIZER_DIR names. Columns: doc_id, n_words, n_pieces.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_pieces(table(spark, folder, "documents").select("doc_id", "text"), read_vocabulary(path)).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to.

    Columns: doc_id, n_shingles, component_id (the least doc_id of the group).
    """
    return near_copy_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that stand in an earlier one.

    Columns: doc_id, n_bytes (before), n_removed, n_spans, kept_sha256 (of the remaining bytes).
    """
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the 64-component vectors, after three rounds.

    Components count as floor(64 x). Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (the distances
    summed over the cluster and over all), centroid_sha256 (of the centroid's components, joined by commas).
    """
    vectors = whole_vectors(table(spark, folder, "embeddings"), 64).where(F.size("vector") == 64)
    assigned, found = centroids.cluster(vectors, k=16, rounds=3)
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # at most sixteen rows
    rows = [(number, sums.get(number, 0), sum(sums.values()), ",".join(map(str, centroid))) for number, centroid in enumerate(found.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that occur most beyond chance, of those found 100 times or more.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its parts), n (all words of the language), score.
    """
    return collocations(table(spark, folder, "documents"), top=2000, least=100)
