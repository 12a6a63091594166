"""Find runs of words that repeat with a fixed period, and write each repetition once.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words of a text, so that equal
stretches of one length have equal names. A stretch whose next occurrence lies at most its own
length further on overlaps or touches it, and the distance is a period there. Neighbouring places
with the same distance form one progression, which covers the whole run: no word before or after it
continues the period. Distances above half the length are taken, so each run is proposed at one
length only.

Stretches that occur once can't lie in a run, so few places are left after the first lengths. Names
come from sorting and not from hashes; equal names mean equal words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import Slice, slices, spaced_words

SHORTEST = 6  # words in a run, at least
REPETITIONS = 4  # periods in a run, at least
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def runs_of(codes: np.ndarray, shortest: int = SHORTEST,
            repetitions: int = REPETITIONS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run in a sequence of numbers.

    Runs are sorted by start, then period.
    """
    places, names = np.arange(len(codes)), np.asarray(codes)
    found = [np.empty((0, 3), np.int64)]
    length = 1
    while len(places):
        order = np.argsort(names, kind="stable")
        place = places[order]
        same = names[order[1:]] == names[order[:-1]]
        distance = np.diff(place)
        near = np.flatnonzero(same & (distance > length // 2) & (distance <= length))
        if len(near):
            near = near[np.argsort(place[near])]
            at, period = place[near], distance[near]
            first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0)))
            last = np.append(first[1:], len(at)) - 1
            size = at[last] - at[first] + period[first] + length
            long = size >= np.maximum(shortest, repetitions * period[first])
            found.append(np.column_stack([at[first], size, period[first]])[long])
        # Name the stretches of twice the length by the names of their halves.
        again = np.append(same, False) | np.append(False, same)
        group = np.cumsum(np.append(True, ~same))
        half = np.zeros(len(codes) + length, np.int64)
        half[place[again]] = group[again]
        places = np.flatnonzero((half[:len(codes)] > 0) & (half[length:] > 0))
        names = half[places] * (group[-1] + 1) + half[places + length]
        length *= 2
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapsed(part: Slice, shortest: int, repetitions: int) -> pa.Array:
    """Runs and shortened text of every text of a slice."""
    texts = len(part.starts)
    words, row = spaced_words(part, SPACE)
    codes = words.indices.to_numpy().astype(np.int64)
    # A number of its own between neighbouring texts keeps runs from crossing them.
    apart = np.arange(len(row)) + row
    sequence = -1 - np.arange(len(row) + texts)
    sequence[apart] = codes
    start, length, period = runs_of(sequence, shortest, repetitions)
    word = np.searchsorted(apart, start)

    covered = np.zeros(len(row) + 1, np.int64)
    np.add.at(covered, word + period, 1)
    np.add.at(covered, word + length, -1)
    kept = np.cumsum(covered[:-1]) == 0

    final = np.zeros(len(row), bool)  # the last kept word of a text has no space after it
    at = np.flatnonzero(kept)
    final[at[np.append(row[at[1:]] != row[at[:-1]], True)[:len(at)]]] = True
    letters = part.data[~SPACE[part.data]]
    width = pc.binary_length(words.dictionary).to_numpy()[codes]
    taken = np.where(kept, width + ~final, 0)
    out = np.full(taken.sum(), 32, np.uint8)
    letter = np.ones(len(out), bool)
    letter[np.cumsum(taken)[kept & ~final] - 1] = False
    out[letter] = letters[np.repeat(kept, width)]

    def ends(counts: np.ndarray) -> pa.Buffer:
        return pa.py_buffer(np.append(0, np.cumsum(counts)).astype(np.int32))

    text = pa.StringArray.from_buffers(
        texts, ends(np.bincount(row, taken, texts)), pa.py_buffer(out))
    first = np.searchsorted(row, np.arange(texts))
    run = pa.StructArray.from_arrays(
        [pa.array(word - first[row[word]]), pa.array(length), pa.array(period)],
        ["start", "length", "period"])
    per_text = np.append(0, np.cumsum(np.bincount(row[word], minlength=texts)))
    runs = pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), run)
    return pa.StructArray.from_arrays([runs, text], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST,
                  repetitions: int = REPETITIONS) -> DataFrame:
    """``docs`` with the periodic runs of each text (``runs``) and the text without them.

    Words are what stands between white space (ASCII). A run has at least ``shortest`` words and
    ``repetitions`` times its smallest period; ``start`` is the number of its first word, from 0.
    ``collapsed`` keeps the first period of every run and all words outside runs, joined by one
    space. A null, empty or blank text has no runs and an empty ``collapsed``. Repeated rows get
    the same results; input columns of these names are replaced. Runs never cross texts. A task
    holds one batch of texts; its memory follows the longest text.
    """
    none = pa.array([], pa.struct([
        ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
        ("collapsed", pa.string())]))

    @F.arrow_udf(f"struct<runs:{RUN_TYPE},collapsed:string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([none, *(_collapsed(part, shortest, repetitions).cast(none.type)
                                            for part in slices(texts))])

    return (docs.withColumn("_result", collapse(F.col(text_column)))
            .withColumns({"runs": F.col("_result.runs"), "collapsed": F.col("_result.collapsed")})
            .drop("_result"))
