"""Encoding texts into the pieces of a SentencePiece model, and decoding them.

Spaces become a visible mark that begins a word.  The distinct marked words of a
batch are sorted, so that they lie in the order of a depth-first walk through
their trie.  The forward pass over a word keeps, for each position, the best
last piece of the text up to there; the next word in order takes over the states
of the prefix that both share and goes on from there.

Unigram models score a path by the sum of its pieces' scores.  Models of merges
(BPE) have no such sum: there a piece may follow another exactly if merging
their joined characters by rank gives back the same two, which leaves one path
for each prefix, the one that the merges build.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from .textbytes import slices

MARK = "▁"
#: Words whose pieces a Python worker remembers, about.
REMEMBERED = 500_000
_BYTE, _NORMAL, _USER = 6, 1, 4
_BPE = 2


class PieceModel:
    """Vocabulary of a model file whose normalization is the identity (else ValueError)."""

    def __init__(self, data: bytes):
        self.data = data
        proto = model_format.ModelProto.FromString(data)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.merges = proto.trainer_spec.model_type == _BPE
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER)}
        self.scores = [p.score for p in proto.pieces]
        self.unknown = next((k for k, p in enumerate(proto.pieces) if p.type == 2), 0)
        self.bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.longest = max(map(len, self.ids), default=1)
        self.spelled = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode()
                        if p.type in (_NORMAL, _USER) else b"" for p in proto.pieces]
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("only models whose pieces stay within a word are supported")
        joined = set("".join(p for p in self.ids if len(p) > 1))
        apart = re.escape("".join(c for c in "\n\t\r\x0b\x0c" if c not in joined))
        self.units = re.compile(f"{MARK}*[^{MARK}{apart}]+|{MARK}+" + (f"|[{apart}]" if apart else ""))
        sizes: dict[str, set[int]] = {}
        for p in self.ids:
            sizes.setdefault(p[-2:], set()).add(len(p))
        #: Lengths of the pieces that end with two characters.
        self.sizes = {k: tuple(sorted(v, reverse=True)) for k, v in sizes.items() if len(k) == 2}
        self._follows: dict[str, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, int] = {}
        self._first = self._count = np.empty(0, np.int64)
        self._pieces = np.empty(0, np.int32)

    def __reduce__(self):
        return _model, (self.data,)

    def _merged(self, text: str) -> list[str]:
        """Join neighbouring parts by rank, the leftmost first among equals, until no two make a piece."""
        parts, ids, scores = list(text), self.ids, self.scores
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                piece = ids.get(parts[k] + parts[k + 1])
                if piece is not None and (best is None or scores[piece] > best):
                    best, at = scores[piece], k
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        if len(self._follows) > 2_000_000:
            self._follows.clear()
        follows = self._merged(before + piece) == ([before, piece] if before else [piece])
        self._follows[before + "\0" + piece] = follows
        return follows

    def encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The piece ids of the words, one after the other, and how many each has; the words must be sorted."""
        forward = self._forward_merges if self.merges else self._forward_scores
        ids, pieces, counts = self.ids, [], []
        states = [("", 0.0)]  # for each position, the last piece of the best path up to it, and the path's score
        previous = ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            forward(word, states)
            first, end = len(pieces), len(word)
            while end:
                piece = states[end][0]
                known = ids.get(piece)
                if known is not None:
                    pieces.append(known)
                elif self.bytes:
                    pieces.extend([self.bytes[b] for b in reversed(piece.encode())])
                else:
                    pieces.append(self.unknown)
                end -= len(piece)
            pieces[first:] = pieces[: first - 1 if first else None : -1]
            counts.append(len(pieces) - first)
            previous = word
        return pieces, counts

    def _forward_merges(self, word: str, states: list[tuple[str, float]]) -> None:
        """Extend the states to the whole word: the one piece up to each position that merging leaves."""
        ids, sizes, follows = self.ids, self.sizes, self._follows
        for end in range(len(states), len(word) + 1):
            last = word[end - 1]
            for size in sizes.get(word[end - 2 : end], ()) if end > 1 else ():
                piece = word[end - size : end]
                if size <= end and piece in ids:
                    before = states[end - size][0]
                    follow = follows.get(before + "\0" + piece)
                    if self._may_follow(before, piece) if follow is None else follow:
                        last = piece
                        break
            states.append((last, 0.0))

    def _forward_scores(self, word: str, states: list[tuple[str, float]]) -> None:
        """Extend the states to the whole word by the path with the highest sum of scores."""
        ids, scores, sizes = self.ids, self.scores, self.sizes
        for end in range(len(states), len(word) + 1):
            last = word[end - 1]
            best = states[end - 1][1] + (scores[ids[last]] if last in ids else -1e6)
            for size in sizes.get(word[end - 2 : end], ()) if end > 1 else ():
                piece = word[end - size : end]
                if size <= end and piece in ids and states[end - size][1] + scores[ids[piece]] > best:
                    best, last = states[end - size][1] + scores[ids[piece]], piece
            states.append((last, best))

    def _learn(self, words: list[str]) -> None:
        """Remember the pieces of words that are not remembered yet."""
        words = sorted(set(words))
        gc.disable()  # the forward pass makes very many small tuples and no cycles
        try:
            pieces, count = map(np.array, self.encode_words(words))
        finally:
            gc.enable()
        self._first = np.r_[self._first, len(self._pieces) + np.cumsum(count) - count]
        self._count = np.r_[self._count, count]
        self._pieces = np.r_[self._pieces, pieces.astype(np.int32)]
        self._words.update(zip(words, range(len(self._words), len(self._words) + len(words))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of whole texts, one after the other, and each text's first (plus the total)."""
        split = [self.units.findall(self.prefix + t.replace(" ", MARK)) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        if len(self._words) > REMEMBERED:
            self._forget()
        at = list(map(self._words.get, words))
        new = [k for k, found in enumerate(at) if found is None]
        if new:
            self._learn([words[k] for k in new])
            for k in new:
                at[k] = self._words[words[k]]
        at = np.array(at, np.int64)
        count = self._count[at]
        ends = np.cumsum(count)
        pieces = self._pieces[np.repeat(self._first[at] - (ends - count), count) + np.arange(count.sum())]
        return pieces, np.r_[0, ends][np.cumsum([0, *map(len, split)])]

    def decode(self, ids) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        text = b"".join([self.spelled[k] for k in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(4)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def load_model(path: str) -> PieceModel:
    """Read a model file (on the machine that builds the query; tasks get its content)."""
    with open(path, "rb") as file:
        return _model(file.read())


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``pieces`` (ids), ``n_pieces`` and ``lossless`` of every whole text.

    ``lossless`` says whether decoding the ids gives the text back.  It does not
    where a text holds the word mark itself.  Null texts count as empty and have
    no pieces.  Repeated rows are encoded each.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            pieces, first = model.encode(texts)
            ids = pieces.tolist()
            same = [model.decode(ids[a:b]) == t for a, b, t in zip(first[:-1], first[1:], texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(pieces)),
                 pa.array(np.diff(first).astype(np.int32)), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, pieces array<int>, n_pieces int, lossless boolean")
