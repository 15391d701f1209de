"""Encode and decode texts with a SentencePiece model by a forward pass over shared prefixes.

Texts are split into marked words (white space is a mark at the start of a word), and the
distinct words of a batch are sorted, which lays them out as the depth-first walk of a trie. The
forward pass over a word starts where it leaves the word before it, so a common prefix is computed
once. For a unigram model the state of a prefix is the best score and the last piece that gives it
(Viterbi). For a BPE model it is the last piece of the prefix's own encoding, which is the one
piece that may follow the piece before it without the two being merged otherwise; so the ids are
those that merging the whole text in order of rank gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from marketmood.llm.words import slices, text_bytes

MARK = "▁"
#: Encoded words and checked pairs that a Python worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes of text that are encoded at once, apart from longer single texts.
SLICE_BYTES = 2**20


class PieceEncoder:
    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size, m = self.model.get_piece_size(), self.model
        special = [m.is_control(i) or m.is_unknown(i) or m.is_byte(i) for i in range(size)]
        self.ids = {m.id_to_piece(i): i for i in range(size) if not special[i]}
        self.scores = {p: m.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(m.id_to_piece(i)[3:5], 16): i for i in range(size) if m.is_byte(i)}
        self.surface = [
            b"" if m.is_control(i) else bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i)
            else " ⁇ ".encode() if m.is_unknown(i) else m.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        self.longest = max(map(len, self.ids), default=1)
        # Texts are cut where no piece reaches across: before a mark, and around characters that
        # stand alone in the model, such as line feeds.
        joined = set("".join(p for p in self.ids if len(p) > 1)) - {MARK}
        inside = any(MARK in p.lstrip(MARK) for p in self.ids) or not joined
        letters = "".join(map(re.escape, sorted(joined)))
        self.words = re.compile(".+" if inside else f"{MARK}*[{letters}]+|{MARK}+|[^{MARK}{letters}]", re.S)
        # Merges of a BPE model are numbered, so its scores are whole numbers.
        self.merges = all(s == int(s) for s in self.scores.values())
        self.unseen = min(self.scores.values(), default=0.0) - 10
        self.encoded: dict[str, bytes] = {}  # ids as 32-bit integers
        self.single = [i.to_bytes(4, "little") for i in range(size)]
        self.pairs: dict[int, bool] = {}  # by both ids in one number

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left + right`` ends with just these two pieces."""
        parts, scores = list(left + right), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        known = parts == [left, right]
        if left in self.ids and right in self.ids:
            self.pairs[self.ids[left] << 32 | self.ids[right]] = known
        return known

    def _last_scored(self, word: str, end: int, totals: list[float]) -> tuple[int, int | None]:
        """Start and id of the last piece of the best-scoring pieces of ``word[:end]``; its score goes to ``totals``."""
        best = max(
            (totals[start] + self.scores.get(word[start:end], self.unseen), -start)
            for start in range(max(0, end - self.longest), end) if end - start == 1 or word[start:end] in self.ids)
        totals.append(best[0])
        return -best[1], self.ids.get(word[-best[1]:end])

    def _encode_words(self, words: list[str]) -> None:
        """Encode ``words`` (sorted, distinct): one walk of their trie. ``starts`` and ``lasts`` hold the start and the id of the
        last piece of each prefix of the word before."""
        ids, pairs, merges = self.ids.get, self.pairs.get, self.merges
        starts, lasts, totals, before = [0], [None], [0.0], ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1:], lasts[shared + 1:], totals[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                if merges:
                    # The shortest piece that isn't merged with the one before it.
                    start = end - 1
                    piece = last = ids(word[start:end])
                    while start:
                        if piece is not None or start == end - 1:
                            left = lasts[start]
                            known = None if piece is None or left is None else pairs(left << 32 | piece)
                            if known or known is None and self._apart(word[starts[start]:start], word[start:end]):
                                break
                        start -= 1
                        piece = ids(word[start:end])
                    if not start and piece is None:
                        start, piece = end - 1, last
                else:
                    start, piece = self._last_scored(word, end, totals)
                starts.append(start)
                lasts.append(piece)
            found, end = [], len(word)
            while end:
                piece, start = lasts[end], starts[end]
                if piece is not None:
                    found.append(piece)
                elif self.byte_ids:
                    found += [self.byte_ids[b] for b in reversed(word[start:end].encode())]
                else:
                    found.append(self.model.unk_id())
                end = start
            self.encoded[word] = b"".join([self.single[i] for i in reversed(found)])
            before = word

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [self.words.findall(self.model.normalize(t)) if t else [] for t in texts]
        if len(self.encoded) > REMEMBERED:
            self.encoded.clear()
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        self._encode_words(sorted(set(chain.from_iterable(split)) - self.encoded.keys()))
        for words in split:
            ids = np.frombuffer(b"".join(map(self.encoded.__getitem__, words)), "<i4")
            if not self.byte_ids and len(ids):  # unknown characters in a row are one piece
                unknown = ids == self.model.unk_id()
                ids = ids[~(unknown & np.r_[False, unknown[:-1]])]
            yield ids

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def _model_bytes(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


_LOADED: dict[int, PieceEncoder] = {}


def _held(model) -> PieceEncoder:
    """One encoder a Python worker and model."""
    if model.value[0] not in _LOADED:
        _LOADED.clear()
        _LOADED[model.value[0]] = PieceEncoder(model.value[1])
    return _LOADED[model.value[0]]


def _broadcast(df: DataFrame, path: str | None):
    data = _model_bytes(path)
    return df.sparkSession.sparkContext.broadcast((hash(data), data))


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text", ids_col: str = "ids", intact_col: str | None = None,
) -> DataFrame:
    """``docs`` with the piece ids of each whole text as ``ids`` in place of ``text``; null and empty texts get no ids.

    ``model_path`` names a SentencePiece file (by default the BPE model in ``TOKENIZER_DIR``). ``intact_col``
    adds a column that tells whether the ids decode to the text exactly, a literal U+2581 counting as a space.
    Another column named like a new one is replaced. Texts pass through a Python worker once, a few at a time.
    """
    model = _broadcast(docs, model_path)
    kept = [f for f in docs.schema if f.name not in (text_col, ids_col, intact_col)]
    added = [StructField(ids_col, ArrayType(IntegerType()))] + ([StructField(intact_col, BooleanType())] if intact_col else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(text_bytes(batch.column(0))[1])
            for first, last in slices(sizes + 1, SLICE_BYTES):
                part = batch.slice(first, last - first)
                texts, encoder = [t or "" for t in part.column(0).to_pylist()], _held(model)
                ids = list(encoder.encode(texts))
                ends = pa.array(np.r_[0, np.cumsum([len(i) for i in ids])], pa.int32())
                columns = [*part.columns[1:], pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))]
                if intact_col:
                    columns.append(pa.array([encoder.decode(i) == t.replace(MARK, " ") for i, t in zip(ids, texts)]))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept + added])

    return docs.select(F.col(text_col), *[F.col(f"`{f.name}`") for f in kept]).mapInArrow(encode, StructType(kept + added))


def decode_pieces(encoded: DataFrame, model_path: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that ``ids`` stand for as ``text``; null ids give the empty text.
    Texts come back exactly, but for a literal U+2581, which stands for a space in the pieces."""
    model = _broadcast(encoded, model_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(["" if ids is None else _held(model).decode(ids) for ids in rows], dtype=object)

    return encoded.withColumn(text_col, decode(F.col(ids_col)))
