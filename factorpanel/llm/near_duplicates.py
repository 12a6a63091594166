"""Find texts whose sets of word n-grams overlap, with banded MinHash and exact verification.

1. Texts with equal word sequences are copies of one another; one of each is compared.
2. MinHash values are cut into bands. The numbers of bands and of rows in one follow from the
   threshold and the wanted recall. Texts that share a band are candidates.
3. Candidates are compared on their full n-gram sets. Small groups that hang together are gathered
   once, whatever the number of bands they share, and so are large ones in which most texts share
   bands, like versions of one page. In other large groups, such as pages with the same template,
   few texts share a band with each other; there each band is compared by itself, and a pair counts
   in the first band that it shares. Either way texts are compared block by block, so a task
   holds two blocks at most. Only link counts and one link per text leave a block.
4. Verified links give the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.components import components
from factorpanel.llm.text import NO_ID, Slice, mixed, row_key, slices, stored, words

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 200
BLOCK = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = "array<struct<group: long, band: int, block: long, blocks: long>>"


def choose_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that keep the recall with ``MAX_HASHES``."""
    best = None
    for rows in range(1, MAX_HASHES + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if best is None or bands * rows <= MAX_HASHES:
            best = bands, rows
        else:
            break
    return best


def shingles(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of words, where each row's begin, and the words of each row.

    A text of fewer words than n is one n-gram.
    """
    hashes, rows, _ = words(part)
    counts = np.bincount(rows, minlength=len(part.starts))
    grams = np.maximum(counts - n + 1, np.minimum(counts, 1))
    first = np.append(0, np.cumsum(counts)[:-1])
    starts = np.append(0, np.cumsum(grams)[:-1])
    at = np.repeat(first - starts, grams) + np.arange(grams.sum())
    width = np.repeat(np.minimum(counts, n), grams)
    padded = np.append(hashes, np.zeros(n, np.uint64))
    out = np.zeros(len(at), np.uint64)
    for i in range(n):
        out = mixed(out * _STEP + np.where(i < width, padded[at + i], np.uint64(i + 1)))
    return out, starts, counts


def _signature_rows(batches: Iterator[pa.RecordBatch], n: int, bands: int,
                    rows: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(8)
    factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        for part in slices(batch.column("text")):
            grams, starts, counts = shingles(part, n)
            some = np.flatnonzero(counts)
            if not len(some):
                continue
            starts = starts[some]
            values = np.zeros((bands, len(some)), np.uint64)
            for i, factor in enumerate(factors):
                least = np.minimum.reduceat(mixed(grams * factor), starts)
                values[i // rows] = mixed(values[i // rows] * _STEP + least + np.uint64(i))
            place = np.arange(len(grams), dtype=np.uint64) - np.repeat(
                starts, np.diff(np.append(starts, len(grams)))).astype(np.uint64)
            spots = mixed(place + _STEP)
            at = pa.array(some + part.first)
            yield pa.record_batch({
                "_id": batch.column("_id").take(at), "_fp": batch.column("_fp").take(at),
                "first": np.add.reduceat(grams * spots, starts).view(np.int64),
                "second": np.add.reduceat(mixed(grams ^ spots), starts).view(np.int64),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, values.size + 1, bands, dtype=np.int32),
                    values.T.ravel().view(np.int64))})


def _set_rows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each text."""
    for batch in batches:
        for part in slices(batch.column("text")):
            grams, starts, _ = shingles(part, n)
            sets = [np.unique(x) for x in np.split(grams, starts[1:])]
            edges = np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int32)
            rows = batch.slice(part.first, part.last - part.first)
            yield pa.record_batch({
                **{c: rows.column(c) for c in ("node", "copies", "places", "bands")},
                "grams": pa.ListArray.from_arrays(edges, np.concatenate(sets).view(np.int64))})


def similar(sets: list[np.ndarray], split: int, threshold: float) -> np.ndarray:
    """Which of the first ``split`` sets reach the Jaccard threshold with which of the others.

    With ``split`` 0, all sets are compared with each other, but none with itself.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = slice(0, split or len(sets))
    right = slice(split, len(sets))
    common = np.zeros((left.stop, len(sets) - split), np.float32)
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width,
                                              width))
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - i * width] = 1
        common += held[left] @ held[right].T
    total = sizes[left][:, None] + sizes[right][None, :] - common
    linked = common >= threshold * total
    if not split:
        np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of the connected part of each member of a block."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root[None, :], len(linked)).min(1)
        least = np.minimum(least, root)[np.minimum(least, root)]
        if (least == root).all():
            return root
        root = least


def _met_before(left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Which texts of ``left`` share a band before number ``band`` with which of ``right``."""
    met = np.zeros((len(left), len(right)), bool)
    for i in range(band):
        met |= left[:, i, None] == right[None, :, i]
    return met


def _compared(table: pa.Table, threshold: float) -> pa.RecordBatch:
    """Link counts of a pair of blocks, and one link from each text to its connected part."""
    second = table.column("second").to_numpy()
    order = np.argsort(second, kind="stable")
    nodes, copies = (table.column(c).to_numpy()[order] for c in ("node", "copies"))
    grams = table.column("grams").combine_chunks()
    edges = grams.offsets.to_numpy()
    values = grams.values.to_numpy().view(np.uint64)
    sets = [values[edges[i]:edges[i + 1]] for i in order]
    split = int((~second).sum()) if second.any() else 0
    linked = similar(sets, split, threshold)
    band = table.column("band")[0].as_py()
    if band > 0:
        bands = table.column("bands").combine_chunks().flatten().to_numpy()
        bands = bands.reshape(len(sets), -1)[order]
        linked &= ~_met_before(bands[:split or len(sets)], bands[split:], band)
    if split:
        links = np.concatenate([linked @ copies[split:], copies[:split] @ linked])
        whole = np.zeros((len(sets), len(sets)), bool)
        whole[:split, split:] = linked
        linked = whole | whole.T
    else:
        links = linked @ copies
    return pa.record_batch({"node": nodes, "links": links.astype(np.int64),
                            "root": nodes[_roots(linked)]})


def _comparison_rows(batches: Iterator[pa.RecordBatch],
                     threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the groups of a partition that is sorted by ``key``."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        keys = [table.column(c).to_numpy() for c in ("group", "band", "a", "b")]
        change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        start = 0
        for cut in np.flatnonzero(change) + 1:
            yield _compared(table.slice(start, cut - start), threshold)
            start = cut
        waiting = table.slice(start)
    if waiting is not None:
        yield _compared(waiting, threshold)


def _places(texts: DataFrame) -> DataFrame:
    """Where each text that shares a band is compared: ``node, places``.

    A place is a group that is compared by itself, and the text's block of it. ``band`` is -1 where
    the group is everything that hangs together by bands.
    """
    banded = texts.select("node", F.posexplode("bands").alias("band", "value"))
    shared = stored(banded.groupBy("band", "value").agg(
        F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1"), "shared-bands")
    found = stored(banded.join(shared, ["band", "value"]).select(
        "node", "band", "a", "n"), "band-members")
    groups = stored(components(found.select("a", F.col("node").alias("b"))), "groups")
    # The comparisons that a group takes as a whole, and band by band.
    sizes = groups.groupBy("component").agg(F.count("*").alias("size")).join(
        shared.join(groups, F.col("a") == F.col("node")).groupBy("component").agg(
            F.sum(F.col("n").cast("double") * F.col("n")).alias("banded")), "component").select(
        "component", "size", ((F.col("size") > BLOCK)
                              & (F.col("banded") < F.col("size").cast("double") * F.col("size")))
        .alias("apart"))
    groups = groups.join(sizes, "component")

    def place(group: str, band: Column, size: str) -> Column:
        blocks = F.ceil(F.col(size) / BLOCK)
        return F.struct(F.col(group).alias("group"), band.cast("int").alias("band"),
                        F.pmod(F.xxhash64("node"), blocks).alias("block"), blocks.alias("blocks"))

    whole = groups.where("not apart").select(
        "node", place("component", F.lit(-1), "size").alias("place"))
    # Within a band, the first text names its group.
    by_band = found.join(groups.where("apart").select("node"), "node").select(
        "node", place("a", F.col("band"), "n").alias("place"))
    return whole.unionByName(by_band).groupBy("node").agg(F.collect_list("place").alias("places"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           words_per_gram: int = WORDS, threshold: float = THRESHOLD,
                           recall: float = RECALL) -> DataFrame:
    """The class of every row that has near duplicates: ``_id, _fp, links, keeper``.

    Rows are named by ``text.row_key``; those with no near duplicate are left out, as are texts
    without words. ``links`` counts the other rows whose n-gram sets reach ``threshold``.
    ``keeper`` is the key (``_id``, ``_fp``) of the first row of the class.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = stored(
        docs.select(*row_key(id_column, text_column), F.col(text_column).alias("text"))
        .mapInArrow(lambda batches: _signature_rows(batches, words_per_gram, bands, rows),
                    "_id long, _fp long, first long, second long, bands array<long>"),
        "signatures")
    distinct = stored(
        signed.groupBy("first", "second").agg(
            F.count("*").alias("copies"), F.min(F.struct("_id", "_fp")).alias("key"),
            F.min("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    by_band = F.col("places")[0]["band"] >= 0
    sets = _places(distinct).join(distinct, "node").select(
        "key.*", "node", "copies", "places", F.when(by_band, F.col("bands")).alias("bands"))
    texts = docs.select(*row_key(id_column, text_column), F.col(text_column).alias("text"))
    sets = texts.join(sets, ["_id", "_fp"]).mapInArrow(
        lambda batches: _set_rows(batches, words_per_gram),
        f"node long, copies long, places {_PLACES}, bands array<long>, grams array<long>")
    # Block i meets every block j >= i.
    pairs = sets.withColumn("place", F.explode("places")).select("*", "place.*").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", "band", F.least("block", "other").alias("a"),
        F.greatest("block", "other").alias("b"), (F.col("block") > F.col("other")).alias("second"),
        "node", "copies", "bands", "grams")
    compared = stored(
        pairs.repartition("group", "band", "a", "b")
        .sortWithinPartitions("group", "band", "a", "b")
        .mapInArrow(lambda batches: _comparison_rows(batches, threshold),
                    "node long, links long, root long"), "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    keyed = (distinct.select("node", "first", "second", "copies", "key")
             .join(links, "node", "left").join(classes, "node", "left")
             .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
             .withColumn("component", F.coalesce("component", "node"))
             .where("links > 0"))
    keepers = keyed.groupBy("component").agg(F.min("key").alias("keeper"))
    classed = keyed.join(keepers, "component").select("first", "second", "links", "keeper")
    return signed.select("_id", "_fp", "first", "second").join(
        classed, ["first", "second"]).select("_id", "_fp", "links", "keeper")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id of the class, a row's own id if nothing is similar. Texts are
    similar if their sets of five-word n-grams have a Jaccard index of 0.8 or more; a shorter text
    is one n-gram, and a null, empty or wordless text is similar to none. ``n_links`` counts the
    similar rows, copies included. Classes hold everything that links connect.
    """
    classes = near_duplicate_classes(docs, id_column, text_column).dropDuplicates(["_id", "_fp"])
    keys = docs.select(id_column, *row_key(id_column, text_column))
    own = F.coalesce("keeper._id", "_id")
    return keys.join(classes, ["_id", "_fp"], "left").select(
        id_column, F.when(own != NO_ID, own).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every class of near duplicates, the one with the smallest id."""
    classes = near_duplicate_classes(docs, id_column, text_column).dropDuplicates(["_id", "_fp"])
    first = Window.partitionBy("_id", "_fp").orderBy("_id")
    rows = docs.select(*row_key(id_column, text_column), F.struct("*").alias("_row"))
    return rows.join(classes, ["_id", "_fp"], "left").where(
        F.col("keeper").isNull() | (F.col("keeper") == F.struct("_id", "_fp"))).withColumn(
        "_copy", F.row_number().over(first)).where(
        F.col("keeper").isNull() | (F.col("_copy") == 1)).select("_row.*")
