"""Test questions and answers that occur in training documents.

A passage is ``window`` consecutive words of a test item, or the whole of a shorter
item. All passages go into one Aho-Corasick automaton, so each document is read once
however many passages there are. Words are runs of digits, letters and characters
beyond ASCII, with A-Z as a-z; what stands between them doesn't matter. Matches are
mapped back to byte offsets in the original text.

The test items are a fixed reference set that every task holds. A set with more than
``ITEMS_PER_SCAN`` items is split, and the documents are read once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapboard.llm.words import ALPHANUMERIC, find_words, text_blocks

WINDOW = 10
ITEMS_PER_SCAN = 50_000
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32


@dataclass
class Normalised:
    """Words of a block of texts, each with one space before and after. ``text`` has a
    character for each byte; ``places`` says where each word starts in it."""

    text: str
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def normalise(data: np.ndarray, bounds: np.ndarray) -> Normalised:
    starts, ends, rows = find_words(data, bounds, ALPHANUMERIC)
    if not len(starts):
        return Normalised("", starts, starts, ends, rows)
    sizes = ends - starts
    new = np.zeros(len(starts), np.int64)
    new[1:] = rows[1:] != rows[:-1]
    # before each word: the words so far with a space each, and " \n" for each new text
    places = np.cumsum(sizes + 1) - sizes + 2 * np.cumsum(new)
    out = np.full(places[-1] + sizes[-1] + 1, ord(" "), np.uint8)
    out[places[new > 0] - 2] = ord("\n")
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    out[at + np.repeat(places - starts, sizes)] = _lower[data[at]]
    return Normalised(out.tobytes().decode("latin-1"), places, starts, ends, rows)


def passages(texts: list[str | None], window: int) -> dict[str, tuple[int, list[int]]]:
    """Each passage with its number of words and the items that have it."""
    found: dict[str, tuple[int, list[int]]] = {}
    for item, text in enumerate(texts):
        for _, data, bounds in text_blocks(pa.array([text], pa.string())):
            words = normalise(data, bounds)
            size = min(window, len(words.places))
            for first in range(len(words.places) - size + 1 if size else 0):
                last = first + size - 1
                end = words.places[last] + words.ends[last] - words.starts[last] + 1
                _, items = found.setdefault(words.text[words.places[first] - 1:end], (size, []))
                if not items or items[-1] != item:
                    items.append(item)
    return found


def find_leaks(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with what they share with ``items`` (item_id, text), in three columns:

    ``n_words``, ``leaks`` (the runs of words inside any passage: ``words`` and the byte
    offsets ``start`` and ``end`` in the text) and ``items`` (the distinct item_ids with a
    passage in the text). A null text has no words. Items without words match nothing; a
    null item_id is never listed, but its passages count as leaks.
    """
    kind = items.schema["item_id"].dataType
    leak = T.StructType([T.StructField(name, T.LongType()) for name in ("words", "first", "start", "end")])
    own = documents.drop("n_words", "leaks", "items")
    schema = T.StructType(own.schema.fields + [
        T.StructField("n_words", T.LongType()), T.StructField("leaks", T.ArrayType(leak)), T.StructField("items", T.ArrayType(kind)),
    ])
    found = own.withColumns({
        "n_words": F.lit(0).cast("long"), "leaks": F.array().cast(schema["leaks"].dataType), "items": F.array().cast(schema["items"].dataType),
    })
    parts = max(1, -(-items.count() // ITEMS_PER_SCAN))
    for part in range(parts):
        rows = items.select("item_id", "text").where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        found = found.mapInArrow(_scanner([row.item_id for row in rows], [row.text for row in rows], window, schema), schema)
    return found


def _scanner(ids: list, texts: list[str | None], window: int, schema: T.StructType):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = list(passages(texts, window).items())
        automaton = ahocorasick.Automaton()
        for number, (passage, _) in enumerate(known):
            automaton.add_word(passage, number)
        if known:
            automaton.make_automaton()
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            leaks, items = batch.column("leaks").to_pylist(), batch.column("items").to_pylist()
            for first, data, bounds in text_blocks(batch.column("text")):
                words = normalise(data, bounds)
                counts[first:first + len(bounds) - 1] = np.bincount(words.rows, minlength=len(bounds) - 1)
                hits = list(automaton.iter(words.text)) if known and words.text else []
                spans: dict[int, list[tuple[int, int]]] = {}
                for (_, number), last in zip(hits, np.searchsorted(words.places, [end for end, _ in hits]) - 1):
                    size, having = known[number][1]
                    row = first + int(words.rows[last])
                    begin = int(np.searchsorted(words.rows, words.rows[last])) if row not in spans else spans[row][0][0]
                    spans.setdefault(row, [(begin, begin)]).append((int(last) - size + 1, int(last) + 1))
                    items[row] += [ids[i] for i in having if ids[i] is not None]
                for row, found in spans.items():
                    begin = found[0][0]
                    old = [(begin + x["first"], begin + x["first"] + x["words"]) for x in leaks[row]]
                    leaks[row] = [
                        {"words": b - a, "first": a - begin, "start": int(words.starts[a] - bounds[row - first]), "end": int(words.ends[b - 1] - bounds[row - first])}
                        for a, b in _merged(old + found[1:])
                    ]
            columns = {name: batch.column(name) for name in batch.schema.names}
            types = batch.schema
            columns |= {
                "n_words": pa.array(counts), "leaks": pa.array(leaks, types.field("leaks").type),
                "items": pa.array([sorted(set(x)) for x in items], types.field("items").type),
            }
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return scan


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans that overlap or touch, joined."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out
