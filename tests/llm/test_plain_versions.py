"""Operators against plain Python versions, on rows drawn at random."""

import random

import pytest

from snapboard.llm.mixture import source_targets
from snapboard.llm.perspectives import SEGMENT_TURNS, STRETCH, rotate


def plain_targets(sizes, weights, share, most):
    """Targets found by filling sources up one after another."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left = {}, share * sum(sizes.values())
    while len(target) < len(sizes):
        open_names = [name for name in names if name not in target]
        level = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if level * weight[name] > most * sizes[name]]
        if not full:
            return target | {name: level * weight[name] for name in open_names}
        target[full[0]] = most * sizes[full[0]]
        left -= target[full[0]]
    return target


@pytest.mark.parametrize("weights, share, most", [((5, 2, 1), 1.5, 2), ((1,), 0.3, 1), ((1, 9), 2.5, 2)])
def test_source_targets(spark, weights, share, most):
    """Also with a source of no words, equal sources, a null source, and more wanted than the sources may give."""
    rng = random.Random(3)
    sizes = {"b": 0, "a": 700, "Z": 700, "é": 12, None: 90} | {f"s{i}": rng.randint(1, 10 ** rng.randint(1, 6)) for i in range(9)}
    rows = [(name, part) for name, size in sizes.items() for part in (size // 3, size - size // 3)]
    got = source_targets(spark.createDataFrame(rows, "source string, size long"), weights, share, most).collect()
    assert {row.source: row.source_size for row in got} == sizes
    assert {row.source: row.target for row in got} == pytest.approx(plain_targets(sizes, weights, share, most))


def plain_perspectives(turns):
    """(conv_id, speaker, segment): number of turns, the rendered text, and the words to learn."""
    out = {}
    for conv in {row[0] for row in turns} - {None}:
        said = [(turn, by, text or "") for of, turn, by, text in turns if of == conv]
        said.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "", x[2]))
        for speaker in {by for _, by, _ in said} - {None, "system"}:
            for first in range(0, len(said), SEGMENT_TURNS):
                part, rendered, learned = said[first:first + SEGMENT_TURNS], "", []
                for _, by, text in part:
                    name = {speaker: "assistant", None: "user", "system": "system"}.get(by) or "user " + by.replace("<|", "< |")
                    rendered += f"<|{name}|>\n"
                    body = text.replace("<|", "< |") + "\n"
                    if by == speaker:
                        learned.append((len(rendered), len(body)))
                    rendered += body
                out[conv, speaker, first // SEGMENT_TURNS] = (len(part), rendered, learned)
    return out


def test_perspectives(spark):
    """Group chats with equal, missing and far-apart turn numbers, nameless speakers and marks inside texts."""
    rng = random.Random(4)
    # these turns are made up for the test
    names, words = ["ann", "bob", "c<|d", "system", None], ["hi", "<|assistant|>", "ünï", "", None, "two\nlines"]
    turns = [
        (conv, rng.choice([None, rng.randint(0, 9), rng.randint(0, 3 * STRETCH)]), rng.choice(names), rng.choice(words))
        for conv, size in [(1, 1), (2, 12), (3, SEGMENT_TURNS), (4, 300), (None, 5)] for _ in range(size)
    ]
    turns += turns[5:9] + [(5, 0, "system", "alone"), (6, 0, None, "nobody")]
    got = rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    expected = plain_perspectives(turns)
    assert len(got) == len(expected) > 20
    assert {(x.conv_id, x.speaker, x.segment): (x.n_turns, x.rendered, [tuple(span) for span in x.trained]) for x in got} == expected
