"""Numbers of word-pieces, without building the pieces.

A word's pieces are found greedily: the longest piece of the vocabulary that starts the word, then
the longest that starts the rest, and so on. The vocabulary is a trie. Where the next
byte leads nowhere, some pieces are certain by then; each node has their number and a
failure link to the node for what is left of the word. So a word takes time in proportion to
its length, and the only work per step is an addition.

The vocabulary marks pieces that end a word. Where the last piece found has no marked form, it counts without
the mark. Words are runs of digits, letters and characters beyond
ASCII, or runs of other visible characters, with A-Z as a-z.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.llm.words import ALPHANUMERIC, NOT_SPACE, find_words, hash_words, text_blocks

#: Stands behind the last byte of a word and of the pieces that end one.
END = 256
WORDS_KEPT = 1 << 20


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer's JSON file whose ``end_of_word_suffix`` marks the ends of words.

    Such files write each byte as a character: printable ones of Latin-1 as they are, the others in order from
    U+0100.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    mark, pieces = model["end_of_word_suffix"], []
    for piece in model["vocab"]:
        body = piece.removesuffix(mark)
        if body and all(c in byte_of for c in body):
            pieces.append((*(byte_of[c] for c in body), *[END] * (body != piece)))
    return pieces


class PieceCounter:
    """The automaton. ``step`` has a node for (node * 257 + byte); ``fail`` is -1 where a word has no pieces."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]) -> None:
        self.step: dict[int, int] = {}
        self.fail, self.popped, whole, above = [0], [0], [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for symbol in piece:
                key = node * 257 + symbol
                if key not in self.step:
                    self.step[key] = len(whole)
                    above.append((node, symbol))
                    whole.append(False)
                    self.fail.append(-1)
                    self.popped.append(0)
                node = self.step[key]
            whole[node] = node > 0
        below: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(above[1:], 1):
            below.setdefault(parent, []).append(node)
        waiting = deque(below.get(0, []))
        while waiting:
            node = waiting.popleft()
            waiting.extend(below.get(node, []))
            if whole[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            parent, symbol = above[node]
            back, popped = (self.fail[parent] if parent else -1), self.popped[parent]
            while back >= 0 and back * 257 + symbol not in self.step:
                popped += self.popped[back]
                back = self.fail[back] if back else -1
            if back >= 0:
                self.fail[node], self.popped[node] = self.step[back * 257 + symbol], popped

    def count(self, word: bytes) -> int:
        """The number of pieces of a word; 1, for an unknown word, if the vocabulary can't spell it."""
        step, fail, popped, node, total = self.step, self.fail, self.popped, 0, 0
        for symbol in (*word, END):
            while (following := step.get(node * 257 + symbol)) is None:
                if not node:
                    # at the end mark, all bytes are in pieces
                    return total if symbol == END else 1
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = following
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


def count_pieces(documents: DataFrame, pieces: Iterable[tuple[int, ...]]) -> DataFrame:
    """``documents`` with ``n_words`` and ``n_pieces`` of each text; a null text has none.

    A task looks each distinct word up once, as long as it remembers it.
    """
    counter = PieceCounter(pieces)
    own = documents.drop("n_words", "n_pieces")
    schema = own.withColumns({"n_words": F.lit(0).cast("long"), "n_pieces": F.lit(0).cast("long")}).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            n_words, n_pieces = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for first, data, bounds in text_blocks(batch.column("text")):
                text = data.tobytes().lower()
                for kind in (ALPHANUMERIC, NOT_SPACE & ~ALPHANUMERIC):
                    starts, ends, rows = find_words(data, bounds, kind)
                    hashes, at, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
                    if len(known) > WORDS_KEPT:
                        known.clear()
                    counts = np.empty(len(hashes), np.int64)
                    for i, (key, a, b) in enumerate(zip(hashes.tolist(), starts[at].tolist(), ends[at].tolist())):
                        if (n := known.get(key)) is None:
                            n = known[key] = counter.count(text[a:b])
                        counts[i] = n
                    part = slice(first, first + len(bounds) - 1)
                    n_words[part] += np.bincount(rows, minlength=len(bounds) - 1)
                    n_pieces[part] += np.bincount(rows, counts[which], len(bounds) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_words), pa.array(n_pieces)], schema.names)

    return own.mapInArrow(counted, schema)
