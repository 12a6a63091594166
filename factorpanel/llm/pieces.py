"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed and rebuilt part by part: its normaliser, the marker that stands for a
space, its vocabulary with scores (or the merges that the scores order) and the fallback to bytes.
Texts are cut before every run of spaces that follows other characters. No piece of the vocabulary
crosses such a place, which is checked, so encoding the cuts one by one gives the same ids as
encoding the whole text, and each distinct cut is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNIGRAM, BPE = 1, 2  # model types
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6  # piece types
CACHED_WORDS = 300_000
THREADS = "2"  # per Python worker; more of them mostly wait for each other
_CUTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, len(found), left, right))
    return [(left, right) for _, _, left, right in sorted(found)]


class PieceTokenizer:
    """Encode and decode as the SentencePiece model does."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kind, spec = proto.trainer_spec.model_type, proto.normalizer_spec
        if kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("the space marker must lead its word")
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.pieces = [p.piece for p in proto.pieces]
        self.types = [p.type for p in proto.pieces]
        self.kind, self.scores = kind, [p.score for p in proto.pieces]
        self.charsmap = None
        if spec.precompiled_charsmap:
            from tokenizers import normalizers
            self.charsmap = normalizers.Precompiled(spec.precompiled_charsmap)
        self.known: dict[str, bytes] = {}
        self.raw = [bytes([int(p[3:5], 16)]) if t == BYTE
                    else b"" if t == CONTROL
                    else " ⁇ ".encode() if t == UNKNOWN
                    else p.replace(SPACE, " ").encode() for p, t in zip(self.pieces, self.types)]

    @cached_property
    def tokenizer(self):
        """The library's tokenizer; decoding does without it."""
        from tokenizers import AddedToken, Tokenizer, models

        unknown, fallback = self.types.index(UNKNOWN), BYTE in self.types
        if self.kind == BPE:
            own = Tokenizer(models.BPE(
                vocab={p: i for i, p in enumerate(self.pieces)}, merges=_merges(self._usable()),
                unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=fallback))
        else:
            own = Tokenizer(models.Unigram(list(zip(self.pieces, self.scores)), unk_id=unknown,
                                           byte_fallback=fallback))
        user = [AddedToken(p, normalized=False) for p, t in zip(self.pieces, self.types)
                if t == USER_DEFINED]
        if user:
            own.add_tokens(user)
        return own

    @cached_property
    def cuts(self) -> bool:
        """Whether texts may be cut before spaces: no piece has a space after something else."""
        return not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._usable())

    def _usable(self) -> dict[str, float]:
        return {p: s for p, s, t in zip(self.pieces, self.scores, self.types)
                if t in (NORMAL, USER_DEFINED)}

    def normalize(self, text: str) -> str:
        """The text as the model sees it, spaces marked."""
        if self.charsmap is not None:
            text = self.charsmap.normalize_str(text)
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self.prefix:
            text = " " + text
        return text.replace(" ", SPACE)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; distinct words go to the library in one multithreaded batch."""
        cut = _CUTS.findall if self.cuts else lambda text: [text] if text else []
        words = [cut(self.normalize(text)) for text in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, set().union(*words)
        new = list(new)
        for word, found in zip(new, self.tokenizer.encode_batch_fast(
                new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_tokenizers: dict[bytes, PieceTokenizer] = {}


def _tokenizer(model: bytes) -> PieceTokenizer:
    if model not in _tokenizers:
        _tokenizers[model] = PieceTokenizer(model)
    return _tokenizers[model]


def _encode_rows(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("RAYON_NUM_THREADS", THREADS)
    tokenizer = _tokenizer(model)
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            ids = tokenizer.encode([t or "" for t in part.column("_text").to_pylist()])
            edges = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            yield pa.record_batch({
                "_row": part.column("_row"),
                "ids": pa.ListArray.from_arrays(edges, np.concatenate(ids) if ids else [])})


def _decode_rows(batches: Iterator[pa.RecordBatch], model: bytes,
                 ids_column: str) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(model)
    for batch in batches:
        texts = [tokenizer.decode(np.asarray(x.values)) if x.is_valid else ""
                 for x in batch.column("_row").field(ids_column)]
        yield pa.record_batch({"_row": batch.column("_row"), "text": pa.array(texts, pa.string())})


def encode(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``ids``, the piece ids of each whole text.

    ``model`` is the content of a SentencePiece model file. A null or empty text has no ids. An
    input column named ``ids`` is replaced.
    """
    row = F.struct(*[c for c in docs.columns if c not in ("ids", text_column)])
    rows = docs.select(F.col(text_column).alias("_text"), row.alias("_row"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encode_rows(batches, model),
                           f"_row {kind}, ids array<int>").select("_row.*", "ids")


def decode(encoded: DataFrame, model: bytes, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``text``, rebuilt from the ids; null ids give an empty text.

    An input column named ``text`` is replaced.
    """
    row = F.struct(*[c for c in encoded.columns if c != "text"])
    rows = encoded.select(row.alias("_row"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _decode_rows(batches, model, ids_column),
                           f"_row {kind}, text string").select("_row.*", "text")
