"""Conversations rendered from each participant's point of view.

For every participant of a conversation the whole dialogue is rendered with that
speaker as the assistant and the others as named users; only the assistant's words are
marked for training. A two-party chat so gives two examples, a group chat one for
each member.

A rendering is cut into segments of at most ``SEGMENT_TURNS`` turns, so that a
conversation of any length never has to fit in one row. Segments in order of ``segment``,
joined, are the whole rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_TURNS = 64
STRETCH = 1024
#: Speakers that only set the scene: they are never the assistant and keep their own role.
NARRATORS = ("system",)
OPEN, CLOSE = "<|", "|>"


def _quoted(text: Column) -> Column:
    """``text`` with the marks of a turn's head made harmless."""
    return F.replace(text, F.lit(OPEN), F.lit("< |"))


def _numbered(said: DataFrame) -> DataFrame:
    """``said`` with the ``place`` of each turn in its conversation, from 0. Turns are numbered within
    stretches of ``STRETCH`` turn numbers, so that a very long conversation is shared by many tasks."""
    said = said.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    earlier = Window.partitionBy("of").orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = said.groupBy(F.col("conv_id").alias("of"), F.col("stretch").alias("part")).agg(F.count(F.lit(1)).alias("turns"))
    before = sizes.withColumn("before", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "by", "text")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & F.col("stretch").eqNullSafe(F.col("part"))
    return said.withColumn("place", F.row_number().over(order) - 1).join(before, same).select(
        "conv_id", "by", "text", (F.col("before") + F.col("place")).alias("place")
    )


def rotate(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """One row for each conversation, participant and segment, from (conv_id, turn, role, text).

    Columns: ``conv_id``, ``speaker`` (who is the assistant), ``segment`` (from 0), ``n_turns``,
    ``rendered`` and ``trained`` (character spans, ``start`` and ``length``, of the assistant's
    words). A turn reads ``<|assistant|>``, ``<|user NAME|>`` or ``<|system|>``, a newline, the text
    and a newline. Turns go in order of ``turn``, null first; equal numbers, by speaker and text. A null
    text is an empty one. A turn without a speaker shows as ``<|user|>`` and gives no point of view.
    Rows without a conv_id are left out, and conversations with narrators alone give no rows.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.col("role").alias("by"), F.coalesce("text", F.lit("")).alias("text")
    )
    speakers = said.where(F.col("by").isNotNull() & ~F.col("by").isin(*narrators)).select("conv_id", F.col("by").alias("speaker")).distinct()
    numbered = _numbered(said)
    own = F.col("by").eqNullSafe(F.col("speaker"))
    head = (
        F.when(own, F.lit("assistant"))
        .when(F.col("by").isNull(), F.lit("user"))
        .when(F.col("by").isin(*narrators), F.col("by"))
        .otherwise(F.concat(F.lit("user "), _quoted("by")))
    )
    shown = numbered.join(speakers, "conv_id").select(
        "conv_id", "speaker", F.floor(F.col("place") / SEGMENT_TURNS).alias("segment"), "place", own.alias("own"),
        F.concat(F.lit(OPEN), head, F.lit(CLOSE + "\n")).alias("head"), F.concat(_quoted("text"), F.lit("\n")).alias("body"),
    )
    parts = shown.groupBy("conv_id", "speaker", "segment").agg(
        F.array_sort(F.collect_list(F.struct("place", "own", "head", "body"))).alias("parts")
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + F.length(part["head"]) + F.length(part["body"])).alias("at"),
            F.when(part["own"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(part["head"])).alias("start"), F.length(part["body"]).alias("length")
            )))).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    return parts.select(
        "conv_id", "speaker", "segment", F.size("parts").alias("n_turns"),
        F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"])), "").alias("rendered"), spans.alias("trained"),
    )
