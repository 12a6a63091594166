"""Remove passages that occur more than once in a corpus, with a run-length text index.

A byte goes when some string of ``min_bytes`` bytes that covers it also starts at another place,
in the same text or another one. Overlapping occurrences count, and matches never cross texts.

1. Every window of ``min_bytes`` bytes picks one anchor, a string of ``ANCHOR_BYTES`` in it, by its
   content alone, so equal windows pick equal anchors. Windows in a row that pick the same anchor
   form a piece of text. Pieces whose anchor stands nowhere else hold no repeated window.
2. Pieces that are equal in full are repeated in full. Only pieces that share an anchor but differ
   need a search: they are gathered by anchor, one copy of each.
3. ``RunLengthIndex`` builds the Burrows-Wheeler transform of a bounded batch of such pieces, keeps
   the match length at the ends of its runs, and derives the longest match of every position from
   the last kept one before it. Positions with ``min_bytes`` or more start repeated windows.
4. An anchor with more variants than a batch holds is dealt over several batches. Windows that hold
   the anchor at nearly the same place share most of their bytes, their core. Each batch reports
   the cores of its distinct windows, and only windows whose core several batches report are
   compared one by one.

Copies are counted before anything is gathered, so a passage that stands in a third of all texts
costs one row per text and one indexed copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import RangeHash, Slice, mixed, row_key, slices, stored

ANCHOR_BYTES = 128
VARIANTS_PER_BATCH = 2000
BATCH_BYTES = 1 << 20
WINDOWS_PER_CORE = 32
END = 0xFF  # never a byte of UTF-8

_ANCHOR_HASH, _CONTENT_HASH = RangeHash(5), RangeHash(6)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = width - have
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def find_pieces(part: Slice, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor and content hash of the pieces of a slice."""
    anchor_bytes = min(ANCHOR_BYTES, min_bytes)
    windows = len(part.data) - min_bytes + 1
    long = part.ends - part.starts >= min_bytes
    if not long.any():
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = _ANCHOR_HASH.sums(part.data)
    at = np.arange(len(part.data) - anchor_bytes + 1)
    grams = _ANCHOR_HASH.ranges(sums, at, at + anchor_bytes)
    # The smallest hash in a window wins, the leftmost of equal ones.
    order = (grams & ~_LOW_HALF) | at.astype(np.uint64)
    anchor = _sliding_min(order, min_bytes - anchor_bytes + 1) & _LOW_HALF
    step = np.zeros(windows + 1, np.int8)
    step[part.starts[long]] += 1
    step[part.ends[long] - min_bytes + 1] -= 1
    inside = np.zeros(windows + 2, bool)
    inside[1:-1] = np.cumsum(step[:-1], dtype=np.int8) > 0
    change = np.ones(windows + 1, bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:]))
    content = _CONTENT_HASH.ranges(_CONTENT_HASH.sums(part.data), first, last + min_bytes)
    return (np.searchsorted(part.ends, first, "right"), first, last - first + 1,
            grams[anchor[first].astype(np.int64)], content)


_PIECES = "_id long, _fp long, start int, windows int, anchor long, content long, copies int"


def _piece_rows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each distinct piece of a text; those repeated within it are marked as well."""
    for batch in batches:
        ids, fps = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_id", "_fp"))
        for part in slices(batch.column("text")):
            row, first, windows, anchor, content = find_pieces(part, min_bytes)
            if not len(row):
                continue
            order = np.lexsort((first, content, anchor, row))
            row, first, windows, anchor, content = (
                x[order] for x in (row, first, windows, anchor, content))
            new = np.ones(len(row), bool)
            new[1:] = ((row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
                       | (content[1:] != content[:-1]))
            at = np.flatnonzero(new)
            copies = np.diff(np.append(at, len(row)))
            # Windows of pieces that the text itself repeats, neighbours joined.
            own = np.repeat(copies, copies) > 1
            own_row, own_first = row[own], first[own]
            own_end = own_first + windows[own]
            order = np.argsort(own_first)
            own_row, own_first, own_end = own_row[order], own_first[order], own_end[order]
            gap = np.ones(len(own_row), bool)
            gap[1:] = (own_row[1:] != own_row[:-1]) | (own_first[1:] != own_end[:-1])
            head = np.flatnonzero(gap)
            tail = np.append(head[1:], len(own_row))[:len(head)] - 1
            rows = np.concatenate([row[at], own_row[head]])
            start = np.concatenate([first[at], own_first[head]]) - part.starts[rows]
            none = np.concatenate([np.zeros(len(at), bool), np.ones(len(head), bool)])
            fill = np.zeros(len(head), np.int64)
            yield pa.record_batch({
                "_id": ids[rows + part.first], "_fp": fps[rows + part.first],
                "start": start.astype(np.int32),
                "windows": np.concatenate(
                    [windows[at], own_end[tail] - own_first[head]]).astype(np.int32),
                "anchor": pa.array(np.concatenate([anchor[at].view(np.int64), fill]), mask=none),
                "content": pa.array(np.concatenate([content[at].view(np.int64), fill]), mask=none),
                "copies": np.concatenate([copies, fill]).astype(np.int32)})


class RunLengthIndex:
    """The longest other match of every position of a batch of short texts.

    ``data`` holds the texts, each followed by at least eight ``END`` bytes; text i spans
    ``starts[i]:ends[i]``. Suffixes are sorted as if every text had an end mark of its own.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        lengths = ends - starts
        self.at = np.repeat(starts - np.append(0, np.cumsum(lengths)[:-1]), lengths)
        self.at += np.arange(len(self.at))
        self.stop = np.repeat(ends, lengths)
        self._sort(int(lengths.max(initial=0)))
        self._keep_run_ends()

    def _sort(self, longest: int) -> None:
        """Suffix order by doubling: ranks by the first 8, 16, 32, ... bytes."""
        padded = np.concatenate([self.data, np.full(8, END, np.uint8)])
        self.packed = np.lib.stride_tricks.as_strided(
            padded, (len(self.data), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)
        key = self.packed[self.at]
        self.levels: list[tuple[int, np.ndarray]] = []
        depth = 8
        while True:
            order = np.argsort(key)
            ranked = key[order]
            new = np.ones(len(order), bool)
            new[1:] = ranked[1:] != ranked[:-1]
            # The end of a text sorts last, as its ``END`` bytes do.
            rank = np.full(len(self.data), _LOW_HALF, np.uint32)
            rank[self.at[order]] = np.cumsum(new)
            self.levels.append((depth, rank))
            if depth > longest or new.all():
                break
            ahead = rank[np.minimum(self.at + depth, self.stop)]
            key = (rank[self.at].astype(np.uint64) << np.uint64(32)) | ahead
            depth *= 2
        # Equal suffixes follow the order of their texts.
        order = np.sort((rank[self.at].astype(np.uint64) << np.uint64(32))
                        | np.arange(len(self.at), dtype=np.uint64)) & _LOW_HALF
        self.order = self.at[order]
        self.text_end = self.stop[order]

    def _common(self, a: np.ndarray, b: np.ndarray, stop_a: np.ndarray,
                stop_b: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at a and b."""
        start = a
        for depth, rank in reversed(self.levels):
            same = (rank[a] == rank[b]) & (a + depth <= stop_a) & (b + depth <= stop_b)
            a, b = a + depth * same, b + depth * same
        differ = self.packed[np.minimum(a, len(self.data) - 1)] ^ \
            self.packed[np.minimum(b, len(self.data) - 1)]
        more = np.zeros(len(a), np.int64)
        for shift in range(56, -1, -8):
            more += (differ >> np.uint64(shift)) == 0
        return np.minimum(a - start + more, np.minimum(stop_a - start, stop_b - b + a - start))

    def _keep_run_ends(self) -> None:
        """Runs of the transform, and the match lengths at their first and last suffixes."""
        before = np.full(len(self.data) + 1, END, np.uint8)
        before[1:] = self.data
        letter = before[self.order]
        change = np.ones(len(letter) + 1, bool)
        change[1:-1] = (letter[1:] != letter[:-1]) | (letter[1:] == END)
        self.runs = int(change[:-1].sum())
        self.kept = []
        for ends, step in ((np.flatnonzero(change[:-1]), -1), (np.flatnonzero(change[1:]), 1)):
            other = ends + step
            real = (other >= 0) & (other < len(letter))
            other = np.where(real, other, ends)
            common = self._common(self.order[ends], self.order[other], self.text_end[ends],
                                  self.text_end[other])
            self.kept.append((self.order[ends], np.where(real, common, 0)))

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the longest match with the suffix sorted before it, and after it.

        Between two kept positions the match of a text position is one shorter than that of the
        position before it.
        """
        out = []
        here = np.arange(len(self.data))
        for at, common in self.kept:
            last = np.zeros(len(self.data), np.int64)
            last[at] = at
            value = np.zeros(len(self.data), np.int64)
            value[at] = common
            last = np.maximum.accumulate(last)
            out.append(np.maximum(value[last] - (here - last), 0))
        return out[0], out[1]


_FOUND = ("_id long, _fp long, start int, windows int, anchor long, deal int, core long, "
          "piece binary")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one row, and the length of each value."""
    values = column.cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset:values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[ends[0]:ends[-1]], np.diff(ends)


def _cores(data: np.ndarray, new: np.ndarray, piece: np.ndarray, anchors: np.ndarray,
           min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last of the windows ``new`` that share a core, and the hash of that core.

    The core of neighbouring windows is what all of them cover. Cores lie at fixed distances from
    the anchor, so equal windows have equal cores.
    """
    anchor_bytes = min(ANCHOR_BYTES, min_bytes)
    sums = _ANCHOR_HASH.sums(data)
    at = np.arange(len(data) - anchor_bytes + 1)
    hit = np.flatnonzero(_ANCHOR_HASH.ranges(sums, at, at + anchor_bytes)
                         == anchors.view(np.uint64)[piece[at]])
    # The leftmost hit in a piece is its anchor.
    place = np.zeros(len(anchors), np.int64)
    place[piece[hit][::-1]] = hit[::-1]
    width = min(WINDOWS_PER_CORE, min_bytes)
    core = (place[piece[new]] - new) // width
    change = (piece[new][1:] != piece[new][:-1]) | (core[1:] != core[:-1])
    head = np.flatnonzero(np.append(True, change))
    tail = np.flatnonzero(np.append(change, True))
    start = place[piece[new[head]]] - core[head] * width
    content = _CONTENT_HASH.ranges(_CONTENT_HASH.sums(data), start, start + min_bytes - width + 1)
    return new[head], new[tail], content


def _search(table: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """Repeated windows of a batch of pieces, and the cores of the windows of dealt anchors."""
    column = lambda name: table.column(name).to_numpy()
    raw, lengths = _flat(table.column("piece").combine_chunks())
    starts = np.append(0, np.cumsum(lengths + 8)[:-1])
    ends = starts + lengths
    data = np.full(int((lengths + 8).sum()), END, np.uint8)
    at = np.repeat(starts - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(len(raw))
    data[at] = raw
    index = RunLengthIndex(data, starts, ends)
    before, after = index.matches()
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends - min_bytes + 1] -= 1
    begins = np.cumsum(step[:-1], dtype=np.int8) > 0
    repeated = begins & (np.maximum(before, after) >= min_bytes)
    piece = np.repeat(np.arange(len(starts)), lengths + 8)
    offset = column("start") - starts

    alone = (column("copies") == 1)[piece]
    found = np.concatenate([[False], repeated & alone, [False]])
    edge = np.flatnonzero(found[1:] != found[:-1])
    head, tail = edge[::2], edge[1::2]
    dealt = np.flatnonzero(begins & column("dealt")[piece] & (before < min_bytes))
    first, last, core = (_cores(data, dealt, piece, column("anchor"), min_bytes) if len(dealt)
                         else (dealt, dealt, np.empty(0, np.uint64)))
    both = np.concatenate([head, first])
    owner = piece[both]
    none = np.arange(len(both)) < len(head)
    return pa.record_batch({
        "_id": column("_id")[owner], "_fp": column("_fp")[owner],
        "start": (both + offset[owner]).astype(np.int32),
        "windows": np.concatenate([tail - head, last - first + 1]).astype(np.int32),
        "anchor": column("anchor")[owner], "deal": column("deal")[owner],
        "core": pa.array(np.concatenate([np.zeros(len(head), np.int64), core.view(np.int64)]),
                         mask=none),
        "piece": pa.array([None] * len(head) + [data[a:b + min_bytes].tobytes()
                                                for a, b in zip(first, last)], pa.binary())})


def _window_rows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row with a hash for every window of the given pieces."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, lengths = _flat(batch.column("piece"))
        windows = lengths - min_bytes + 1
        row = np.repeat(np.arange(len(windows)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (np.cumsum(lengths) - lengths)[row] + nth
        first, second = (h.ranges(h.sums(data), at, at + min_bytes).view(np.int64)
                         for h in (_ANCHOR_HASH, _CONTENT_HASH))
        yield pa.record_batch({
            "_id": batch.column("_id").to_numpy()[row], "_fp": batch.column("_fp").to_numpy()[row],
            "start": (batch.column("start").to_numpy()[row] + nth).astype(np.int32),
            "first": first, "second": second})


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted pieces into batches of about ``BATCH_BYTES`` that never split an anchor."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if waiting is not None:
            table = pa.concat_tables([waiting, table])
        anchor, deal = (table.column(c).to_numpy() for c in ("anchor", "deal"))
        cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (deal[1:] != deal[:-1])) + 1
        size = np.append(0, np.cumsum(table.column("length").to_numpy(), dtype=np.int64))
        start = 0
        while (i := np.searchsorted(size[cuts], size[start] + BATCH_BYTES)) < len(cuts):
            yield table.slice(start, cuts[i] - start)
            start = cuts[i]
        waiting = table.slice(start)
    if waiting is not None:
        yield waiting


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted piece."""
    for batch in batches:
        for part in slices(batch.column("text")):
            for i in range(part.first, part.last):
                text = part.data[part.starts[i - part.first]:part.ends[i - part.first]].tobytes()
                wanted = batch.column("wanted")[i].values
                flat = pa.RecordBatch.from_struct_array(wanted)
                starts, lengths = (flat.column(c).to_numpy() for c in ("start", "length"))
                yield pa.record_batch({
                    **{c: flat.column(c) for c in flat.schema.names},
                    "_id": np.repeat(batch.column("_id")[i].as_py(), len(starts)),
                    "_fp": np.repeat(batch.column("_fp")[i].as_py(), len(starts)),
                    "piece": pa.array([text[s:s + n] for s, n in zip(starts, lengths)],
                                      pa.binary())})


def repeated_windows(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Runs of windows that start elsewhere too: ``_id, _fp, start, windows``.

    ``docs`` has ``_id``, ``_fp`` and ``text``.
    """
    pieces = docs.where(F.octet_length("text") >= min_bytes).mapInArrow(
        lambda batches: _piece_rows(batches, min_bytes), _PIECES)
    shared = pieces.where("anchor is not null").groupBy("anchor").agg(
        F.sum("copies").alias("_n")).where("_n > 1").select("anchor")
    # Pieces with a shared anchor, and what texts repeat within themselves (no anchor).
    candidates = stored(
        pieces.join(shared.withColumn("_shared", F.lit(True)), "anchor", "left")
        .where("_shared or anchor is null").drop("_shared"), "repeat-pieces")
    contents = stored(
        candidates.where("anchor is not null").groupBy("anchor", "content", "windows").agg(
            F.sum("copies").alias("copies"), F.min_by(
                F.struct("_id", "_fp", "start"), F.struct("_id", "_fp", "start")).alias("at")),
        "repeat-contents")
    copied = contents.where("copies > 1").select("anchor", "content", "windows")
    full = candidates.join(copied, ["anchor", "content", "windows"], "left_semi")

    variants = contents.groupBy("anchor").agg(F.count("*").alias("_variants")).where("_variants > 1")
    wanted = contents.join(variants, "anchor").select(
        "at.*", "anchor", "copies", (F.col("windows") + (min_bytes - 1)).alias("length"),
        (F.col("_variants") > VARIANTS_PER_BATCH).alias("dealt"),
        F.pmod("content", F.ceil(F.col("_variants") / VARIANTS_PER_BATCH)).cast("int").alias("deal"))
    fields = ["start", "anchor", "copies", "length", "dealt", "deal"]
    by_text = wanted.groupBy("_id", "_fp").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    cut = docs.join(by_text, ["_id", "_fp"]).mapInArrow(
        _cut_rows, ", ".join(f"{c} {dict(wanted.dtypes)[c]}" for c in fields)
        + ", _id long, _fp long, piece binary")
    found = stored(
        cut.repartition("anchor", "deal").sortWithinPartitions("anchor", "deal")
        .mapInArrow(lambda batches: (_search(table, min_bytes)
                                     for table in _whole_anchors(batches)), _FOUND),
        "repeat-found")
    cores = found.where("core is not null")
    met = cores.groupBy("anchor", "core").agg(
        F.min("deal").alias("_low"), F.max("deal").alias("_high")).where("_low < _high")
    across = (cores.join(met, ["anchor", "core"], "left_semi")
              .select("_id", "_fp", "start", "piece")
              .mapInArrow(lambda batches: _window_rows(batches, min_bytes),
                          "_id long, _fp long, start int, first long, second long")
              .groupBy("first", "second")
              .agg(F.count("*").alias("_n"),
                   F.collect_list(F.struct("_id", "_fp", "start", F.lit(1).alias("windows")))
                   .alias("at")).where("_n > 1").select(F.inline("at")))
    columns = ["_id", "_fp", "start", "windows"]
    return (candidates.where("anchor is null").select(columns)
            .unionByName(full.select(columns))
            .unionByName(found.where("core is null").select(columns))
            .unionByName(across.select(columns)))


def _kept_rows(batches: Iterator[pa.RecordBatch], min_bytes: int,
               as_text: bool) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that the repeated windows cover."""
    for batch in batches:
        kept, removed, spans = [], np.zeros(batch.num_rows, np.int64), np.zeros(
            batch.num_rows, np.int64)
        texts = batch.column("_text").cast(pa.large_binary())
        for i, (text, found) in enumerate(zip(texts, batch.column("_found"))):
            text = text.as_py() or b""
            if found.is_valid and len(found):
                runs = pa.RecordBatch.from_struct_array(found.values)
                start = runs.column("start").to_numpy().astype(np.int64)
                end = start + runs.column("windows").to_numpy() + (min_bytes - 1)
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > end[:-1])
                start, end = start[new], end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
                removed[i], spans[i] = int((end - start).sum()), len(start)
                text = b"".join(text[a:b] for a, b in zip(
                    [0, *end.tolist()], [*start.tolist(), len(text)]))
            kept.append(text.decode("utf-8", "ignore") if as_text else text)
        yield pa.record_batch({"_row": batch.column("_row"),
                               "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                               "n_removed": removed, "n_spans": spans})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_bytes: int = 400, as_text: bool = False) -> DataFrame:
    """Every row of ``docs``, its text replaced by the bytes that no repeated string covers.

    The text column gives way to ``kept`` (binary), ``n_removed`` (bytes) and ``n_spans`` (runs removed); input columns of
    these names are replaced too. A cut may fall inside a character; ``as_text`` makes
    ``kept`` a string and drops what is left of such characters. A null text is empty, texts under
    ``min_bytes`` stay whole, rows repeated in full count as two places, and a null or repeated id
    is as good as any other.
    """
    new = ("kept", "n_removed", "n_spans")
    keyed = docs.select(*row_key(id_column, text_column), F.col(text_column).alias("text"))
    found = repeated_windows(keyed, min_bytes).groupBy("_id", "_fp").agg(
        F.collect_list(F.struct("start", "windows")).alias("_found"))
    row = F.struct(*[c for c in docs.columns if c not in (*new, text_column)])
    rows = docs.select(*row_key(id_column, text_column), F.col(text_column).alias("_text"),
                       row.alias("_row"))
    joined = rows.join(found, ["_id", "_fp"], "left").select("_row", "_text", "_found")
    kind = joined.schema["_row"].dataType.simpleString()
    return joined.mapInArrow(
        lambda batches: _kept_rows(batches, min_bytes, as_text),
        f"_row {kind}, kept {'string' if as_text else 'binary'}, n_removed long, n_spans long").select("_row.*", *new)
