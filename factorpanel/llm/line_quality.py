"""Score document quality by labelling every line good or bad with a conditional random field.

Lines are described by shares of characters and words, together with those of their neighbours. A
linear-chain field over the two labels, trained here, gives each line its probability of being
good given the whole document (forward-backward). Their mean, weighted by line length, is the share
of good text, and a logistic curve fitted to the labelled documents turns it into the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import Slice, fit_curve, labelled_sample, logistic, slices, words

TRAINING_DOCUMENTS = 6000
ROUNDS = 300
CLASSES = ("upper", "digit", "symbol", "space", "stop")


def _byte_classes() -> np.ndarray:
    table = np.zeros((len(CLASSES), 256), np.float32)
    table[0, 65:91] = 1
    table[1, 48:58] = 1
    for c in b"!#$%&*+/<=>@\\^_`{|}~[]":
        table[2, c] = 1
    table[3, [9, 32]] = 1
    for c in b".,;:?'\"()-":
        table[4, c] = 1
    return table


_CLASSES = _byte_classes()


def line_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a slice, its length in bytes, and the row it belongs to.

    Every text has one line at least, so an empty text is one empty line.
    """
    breaks = np.flatnonzero(part.data == 10)
    starts = np.concatenate([part.starts, breaks + 1])
    stops = np.concatenate([part.ends, breaks])
    rows = np.concatenate([np.arange(len(part.starts)),
                           np.searchsorted(part.ends, breaks, "right")])
    # Each text's start opens a line and each break another; each line closes at the next stop.
    order = np.lexsort((starts, rows))
    starts, rows_in_order = starts[order], rows[order]
    order = np.lexsort((stops, rows))
    stops, rows = stops[order], rows_in_order
    size = stops - starts
    columns = [np.log1p(size) / 5]
    for table in _CLASSES:
        total = np.append(0, np.cumsum(table[part.data], dtype=np.float64))
        columns.append((total[stops] - total[starts]) / np.maximum(size, 1))
    hashes, owner, at = words(part)
    same = np.zeros(len(hashes) + 1)
    same[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    first, last = np.searchsorted(at, starts), np.searchsorted(at, stops)
    count = last - first
    columns.append((same[last] - same[np.minimum(first + 1, last)]) / np.maximum(count, 1))
    columns.append(np.where(count, size / np.maximum(count, 1), 0) / 10)
    own = np.column_stack(columns)
    before, after = np.zeros_like(own), np.zeros_like(own)
    inside = rows[1:] == rows[:-1]
    before[1:][inside] = own[:-1][inside]
    after[:-1][inside] = own[1:][inside]
    edge = np.ones((2, len(own)))
    edge[0, 1:][inside] = 0
    edge[1, :-1][inside] = 0
    features = np.column_stack([own, before, after, edge.T, np.ones(len(own))])
    return features, size, rows


def _chain(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2 x 2 matrices, each over ``longest`` steps at least, up to a factor."""
    total = steps.copy()
    reach = 1
    while reach < longest:
        total[reach:] = total[:-reach] @ total[reach:]
        total /= total.sum((1, 2), keepdims=True)
        reach *= 2
    return total


@dataclass
class LineField:
    """A linear-chain field over the labels bad (0) and good (1) of the lines of a document."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray  # log potential of a label after another
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of labels of it and its forerunner.

        The first line of a document weighs both labels the same whatever came before, which
        makes the running products start anew there.
        """
        lean = np.clip(((features - self.mean) / self.spread) @ self.weights, -20, 20) / 2
        emit = np.exp(np.column_stack([-lean, lean]))
        first = np.append(True, rows[1:] != rows[:-1])
        steps = np.exp(self.moves)[None] * emit[:, None, :]
        steps[first] = emit[first][:, None, :]
        longest = int(np.bincount(rows).max()) + 1
        ahead = _chain(steps, longest).sum(1)
        ahead /= ahead.sum(1, keepdims=True)
        # Backwards, the product that begins after a line; transposed and turned round.
        after = np.ones((len(rows), 2))
        if len(rows) > 1:
            turned = _chain(np.swapaxes(steps[:0:-1], 1, 2), longest)
            after[:-1] = np.swapaxes(turned, 1, 2)[::-1].sum(2)
            after[:-1][first[1:]] = 1
            after /= after.sum(1, keepdims=True)
        both = ahead * after
        good = both[:, 1] / both.sum(1)
        pairs = np.zeros((len(rows), 2, 2))
        pairs[1:] = ahead[:-1, :, None] * steps[1:] * after[1:, None, :]
        pairs[first] = 0
        total = pairs.sum((1, 2), keepdims=True)
        return good, np.divide(pairs, total, out=pairs, where=total > 0)

    def share(self, features: np.ndarray, size: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Log odds of the share of good text of each document."""
        good, _ = self.marginals(features, rows)
        share = np.bincount(rows, good * (size + 1)) / np.bincount(rows, size + 1)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, part: Slice) -> np.ndarray:
        features, size, rows = line_features(part)
        return logistic(self.slope * self.share(features, size, rows) + self.offset)


def train_field(features: np.ndarray, size: np.ndarray, rows: np.ndarray,
                label: np.ndarray) -> LineField:
    """Fit the field to documents whose lines all carry the document's label."""
    field = LineField(features.mean(0), features.std(0) + 1e-6, np.zeros(features.shape[1]),
                      np.zeros((2, 2)))
    scaled = (features - field.mean) / field.spread
    lines = label[rows].astype(float)
    inside = np.append(False, rows[1:] == rows[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[rows[inside]], label[rows[inside]]), 1)
    flat = np.zeros(len(field.weights) + 4)
    speed, size_of = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, ROUNDS + 1):
        good, pairs = field.marginals(features, rows)
        gradient = np.concatenate([scaled.T @ (good - lines), (pairs.sum(0) - seen).ravel()])
        gradient = gradient / len(rows) + 1e-4 * flat
        speed = 0.9 * speed + 0.1 * gradient
        size_of = 0.99 * size_of + 0.01 * gradient ** 2
        flat = flat - 0.05 * (speed / (1 - 0.9 ** step)) / (
            np.sqrt(size_of / (1 - 0.99 ** step)) + 1e-8)
        field.weights, field.moves = flat[:-4], flat[-4:].reshape(2, 2)
    field.slope, field.offset = fit_curve(field.share(features, size, rows), label)
    return field


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("label").to_numpy()
        for part in slices(batch.column("text")):
            features, size, rows = line_features(part)
            starts = np.searchsorted(rows, np.arange(len(part.starts) + 1))
            yield pa.record_batch({
                "label": label[part.first:part.last],
                "size": pa.ListArray.from_arrays(starts.astype(np.int32), size.astype(np.int64)),
                "features": pa.array([features[a:b].astype(np.float32).tobytes()
                                      for a, b in zip(starts, starts[1:])], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> LineField | None:
    """A field learned from at most ``TRAINING_DOCUMENTS`` of the labelled documents.

    Null labels and ids are left out. Without any labelled document there is no field.
    """
    sample = labelled_sample(docs, labels, id_column, text_column, label_column,
                             TRAINING_DOCUMENTS)
    table = sample.select("label", "text").mapInArrow(
        _feature_rows, "label int, size array<long>, features binary").toArrow()
    if not table.num_rows:
        return None
    size = table.column("size").combine_chunks()
    counts = size.value_lengths().to_numpy()
    features = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32)
    return train_field(features.reshape(counts.sum(), -1).astype(float),
                       size.flatten().to_numpy(), np.repeat(np.arange(len(counts)), counts),
                       table.column("label").to_numpy())


def with_quality(docs: DataFrame, field: LineField | None, text_column: str = "text",
                 name: str = "score") -> DataFrame:
    """``docs`` with the probability that a whole text is of good quality.

    A null text is empty, and an empty text counts as one empty line. Without a field (no labels)
    every score is 0.5. An input column called ``name`` is replaced.
    """
    if field is None:
        return docs.withColumn(name, F.lit(0.5))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate(
                [np.empty(0), *(field.score(part) for part in slices(texts))]))

    return docs.withColumn(name, score(F.col(text_column)))
