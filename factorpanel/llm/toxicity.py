"""Score toxicity by the words that are likelier in toxic texts than in ordinary ones.

Two Kneser-Ney models, one per class, give each word its likelihoods; the words before it play no
part. The models spell words: the chance of a word is that of its first letter, of its next one given
the first, and so on up to ``PREFIX`` bytes, then of the whole word. So a rare form of a known
stem still counts. As Kneser-Ney smoothing asks, the models count the distinct contexts of a word
(here the word before it) rather than its occurrences, so a text that was copied a thousand times
weighs as one. What a class has not seen falls back to counts over all documents, which both
models share.

Each word then has a log-likelihood ratio. Most words of a toxic text are ordinary, and their small
ratios tell topics apart, not tone; so only what a ratio has above ``MARGIN`` counts. The sum over a
text, divided by its number of words, goes through a logistic curve that is fitted to labelled
documents which the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import (LOWER, WORD_BYTE, WORD_HASH, Slice, fit_curve, labelled_sample,
                                  logistic, mixed, slices, stored, words)

TRAINING_DOCUMENTS = 12_000
PREFIX = 12
CONTEXTS = 4  # a stem needs so many distinct contexts to be part of the models
DISCOUNT = 0.75
MARGIN = 2.0
_NEXT = np.uint64(31)


def spelled(part: Slice, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes of the prefixes of each word, shortest first, then of the word; 0 past its end."""
    sums = WORD_HASH.sums(LOWER[part.data])
    inside = np.append(WORD_BYTE[part.data], False)
    out = np.zeros((len(starts), PREFIX + 1), np.uint64)
    more = np.ones(len(starts), bool)
    ends = part.ends[np.searchsorted(part.ends, starts, "right")]
    for n in range(1, PREFIX + 1):
        more &= (starts + n <= ends) & inside[np.minimum(starts + n - 1, len(part.data))]
        at = np.flatnonzero(more)
        out[at, n - 1] = WORD_HASH.ranges(sums, starts[at], starts[at] + n)
    out[:, PREFIX] = mixed(hashes + _NEXT)
    return out


@dataclass
class WordRatios:
    """Log-likelihood ratios of spelled words: of known stems, and of words that leave them."""

    nodes: np.ndarray  # sorted hashes
    ratio: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def of_words(self, spelling: np.ndarray) -> np.ndarray:
        """The ratio of the longest known part of each word."""
        out = np.zeros(len(spelling))
        for column in spelling.T if len(self.nodes) else ():
            at = np.minimum(np.searchsorted(self.nodes, column), len(self.nodes) - 1)
            known = (self.nodes[at] == column) & (column != 0)
            out[known] = self.ratio[at[known]]
        return out

    def evidence(self, part: Slice) -> np.ndarray:
        """Mean excess of the ratios of each text over the margin, on a log scale."""
        hashes, rows, starts = words(part)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        ratio = self.of_words(spelled(part, starts[first], hashes[first]))
        excess = np.maximum(ratio - MARGIN, 0)[which]
        total = np.bincount(rows, excess, len(part.starts))
        count = np.bincount(rows, minlength=len(part.starts))
        return np.log(total / np.maximum(count, 1) + 1e-3)

    def score(self, part: Slice) -> np.ndarray:
        return logistic(self.slope * self.evidence(part) + self.offset)


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of neighbouring words of each slice, with the spelling of the second."""
    for batch in batches:
        label = batch.column("label").to_numpy()
        for part in slices(batch.column("text")):
            hashes, rows, starts = words(part)
            before = np.append(np.uint64(0), hashes[:-1])
            before[np.append(True, rows[1:] != rows[:-1])[:len(rows)]] = 0
            toxic = label[part.first + rows]
            key = mixed(before * _NEXT + hashes) * np.uint64(2) + toxic.astype(np.uint64)
            key, first = np.unique(key, return_index=True)
            spelling = spelled(part, starts[first], hashes[first])
            real = spelling != 0
            yield pa.record_batch({
                "key": key.view(np.int64), "label": toxic[first].astype(np.int32),
                "nodes": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(real.sum(1))).astype(np.int32),
                    spelling[real].view(np.int64))})


def _corpus_rows(batches: Iterator[pa.RecordBatch],
                 nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many words of a partition run through each node."""
    total = np.zeros(len(nodes) + 1, np.int64)
    for batch in batches:
        for part in slices(batch.column("text")):
            hashes, _, starts = words(part)
            _, first, count = np.unique(hashes, return_index=True, return_counts=True)
            for column in spelled(part, starts[first], hashes[first]).T:
                at = np.minimum(np.searchsorted(nodes, column), len(nodes) - 1)
                at[nodes[at] != column] = len(nodes)
                total[:-1] += np.bincount(at, count, len(nodes) + 1)[:-1].astype(np.int64)
            total[-1] += len(hashes)
    some = np.flatnonzero(total)
    yield pa.record_batch({"node": some, "words": total[some]})


def _ratios(node: np.ndarray, parent: np.ndarray, seen: np.ndarray, everywhere: np.ndarray,
            all_seen: np.ndarray, all_words: int) -> np.ndarray:
    """Log-likelihood ratio of every node: of words that end there or go on to unknown forms.

    ``seen`` has the contexts by class (ordinary, toxic), ``everywhere`` the words of the corpus.
    Nodes are sorted by hash; the parent of a first letter is 0.
    """
    at = np.searchsorted(node, parent)
    root = len(node)
    at[parent == 0] = root
    seen = np.vstack([seen, all_seen]).astype(float)
    everywhere = np.append(everywhere, all_words)
    share = everywhere[:-1] / np.maximum(everywhere[at], 1)
    step, leave = np.zeros(len(node)), np.zeros(len(node) + 1)
    for sign, own in ((-1, seen[:, 0]), (1, seen[:, 1])):
        forms = np.bincount(at[own[:-1] > 0], minlength=len(own))
        whole = np.maximum(own[at], 1)
        chance = (np.maximum(own[:-1] - DISCOUNT, 0) + DISCOUNT * forms[at] * share) / whole
        # A class that has not seen the stem takes all chances from the corpus.
        step += sign * np.log(np.where(own[at] > 0, np.maximum(chance, 1e-12),
                                       np.maximum(share, 1e-12)))
        rest = DISCOUNT * np.maximum(forms, 1) / np.maximum(own, 1)
        leave += sign * np.log(np.where(own > 0, np.minimum(rest, 1), 1))
    total, here = np.zeros(len(node)), at.copy()
    total += step
    for _ in range(PREFIX):
        up = here < root
        total[up] += step[here[up]]
        here[up] = at[here[up]]
    # Words may leave a stem for forms that are not in the models; whole words have none.
    return total + np.where(np.bincount(at, minlength=len(node) + 1)[:-1] > 0, leave[:-1], 0)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> WordRatios:
    """Models from at most ``TRAINING_DOCUMENTS`` labelled documents and counts over all texts.

    A third of the labelled documents only serves to fit the curve. Null labels and ids are left
    out. Without labels of both kinds every text scores the share of toxic labels, or 0.5.
    """
    sample = labelled_sample(docs, labels, id_column, text_column, label_column,
                             TRAINING_DOCUMENTS)
    apart = F.pmod(F.xxhash64(F.lit("curve"), "_id"), F.lit(3)) == 0
    contexts = stored(
        sample.where(~apart).select("label", "text").mapInArrow(
            _context_rows, "key long, label int, nodes array<long>")
        .groupBy("key").agg(F.first("label").alias("label"), F.first("nodes").alias("nodes")),
        "contexts")
    counted = contexts.agg(F.count(F.when(F.col("label") == 0, 1)), F.sum("label")).first()
    steps = F.arrays_zip("nodes", F.concat(
        F.array(F.lit(0).cast("long")), F.slice("nodes", 1, F.size("nodes") - 1)).alias("up"))
    table = (contexts.select("label", F.explode(steps).alias("step"))
             .groupBy(F.col("step.nodes").alias("node"))
             .agg(F.first("step.up").alias("up"), F.count("*").alias("n"),
                  F.sum("label").alias("toxic"))
             .where(F.col("n") >= CONTEXTS).toArrow())
    node = table.column("node").to_numpy().view(np.uint64)
    order = np.argsort(node)
    node = node[order]
    up, n, toxic = (table.column(c).to_numpy()[order] for c in ("up", "n", "toxic"))
    ratios = WordRatios(node, np.zeros(len(node)))
    if len(node):
        corpus = (docs.select(F.col(text_column).alias("text"))
                  .mapInArrow(lambda batches: _corpus_rows(batches, node), "node long, words long")
                  .groupBy("node").agg(F.sum("words").alias("words")).toArrow())
        everywhere = np.zeros(len(node) + 1)
        everywhere[corpus.column("node").to_numpy()] = corpus.column("words").to_numpy()
        ratios.ratio = _ratios(node, up.view(np.uint64), np.column_stack([n - toxic, toxic]),
                               everywhere[:-1], np.array(counted), everywhere[-1])

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ratios.evidence(part) for part in slices(batch.column("text"))]
            yield pa.record_batch({"label": batch.column("label"),
                                   "x": np.concatenate([np.empty(0), *found])})

    shown = sample.where(apart).select("label", "text").mapInArrow(
        evidence, "label int, x double").toArrow()
    ratios.slope, ratios.offset = fit_curve(
        shown.column("x").to_numpy(), shown.column("label").to_numpy())
    return ratios


def with_toxicity(docs: DataFrame, ratios: WordRatios, text_column: str = "text",
                  name: str = "score") -> DataFrame:
    """``docs`` with the probability that a whole text is toxic.

    A null, empty or wordless text has no evidence and scores as low as texts do. An input column
    called ``name`` is replaced.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate(
                [np.empty(0), *(ratios.score(part) for part in slices(texts))]))

    return docs.withColumn(name, score(F.col(text_column)))
