"""Removing passages that an earlier document already has.

A passage is found through its windows, the runs of ``window`` consecutive
words.  The search goes through levels of doubling length.  At each level a
window is represented by the run of that length within it whose hash is least;
equal windows have equal representatives.  Only windows whose representative
stands in two documents go on to the level of twice the length, until none is
left or the runs are as long as the windows.  So the first level looks at a
small part of all positions, and the last at little more than what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import raw_texts, sequence_hashes, slices, word_hashes, word_spans

#: Words in a window.
WINDOW = 13


def level_lengths(window: int, doublings: int = 2) -> list[int]:
    """Lengths from the first level to the window's own, each about twice the one before."""
    lengths = [window]
    while len(lengths) <= doublings and lengths[0] > 1:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """The windows of some texts: their first words, and their representatives at any level."""

    def __init__(self, texts: list[bytes], window: int):
        self.window = window
        self.words, self.first = word_hashes(texts)
        starts = np.arange(max(len(self.words) - window + 1, 0))
        owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        whole = owner[starts] == owner[starts + window - 1] if len(starts) else np.zeros(0, bool)
        self.starts, self.owner = starts[whole], owner[starts[whole]]

    def representatives(self, length: int) -> np.ndarray:
        runs = sequence_hashes(self.words, length)
        return _least(runs, self.window - length + 1)[self.starts] if len(self.starts) else runs[:0]

    def among(self, length: int, keys: pa.Array) -> np.ndarray:
        """Which windows have a representative that is in their text's list of keys."""
        lists = keys.fill_null([]) if keys.null_count else keys
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        known = np.unique(_in_text(flat, owner))
        asked = _in_text(self.representatives(length), self.owner)
        at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
        return known[at] == asked if len(known) else np.zeros(len(asked), bool)


def _in_text(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _occurrences(docs: DataFrame, window: int, length: int, before: int | None) -> DataFrame:
    """``key`` and ``holders``: the representatives of the windows that are left, and the ids of texts with them.

    One row for each key and slice of the table, so that a passage that very
    many documents share is gathered before it is shuffled.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            windows = _Windows(raw_texts(part.column("text")), window)
            keys, owner = windows.representatives(length), windows.owner
            if before is not None:
                left = windows.among(before, part.column("shared"))
                keys, owner = keys[left], owner[left]
            named = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[owner]
            keys, owner = keys[named], owner[named]
            ids = part.column("doc_id").fill_null(0).to_numpy()[owner]
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.r_[True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])][: len(keys)]
            keys, ids = keys[new], ids[new]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
            holders = pa.ListArray.from_arrays(pa.array(np.r_[first, len(keys)].astype(np.int32)), pa.array(ids))
            for k in range(0, len(first), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first[k : k + 50_000]].view(np.int64)), holders.slice(k, 50_000)], ["key", "holders"])

    return docs.mapInArrow(find, "key bigint, holders array<bigint>")


def _shared(occurrences: DataFrame, earlier_only: bool) -> DataFrame:
    """``doc_id`` and ``shared``: each document's keys that another (or only: an earlier) document has, too."""
    # Both the aggregation and the join use this one shuffle.
    dealt = occurrences.repartition("key")
    ranges = dealt.groupBy("key").agg(
        F.min(F.element_at("holders", 1)).alias("first"), F.max(F.element_at("holders", -1)).alias("last"))
    # explode_outer, as explode would filter one side of the join first, and the shuffle would not be shared.
    found = dealt.join(ranges.where("first < last"), "key").select("key", "first", F.explode_outer("holders").alias("doc_id"))
    if earlier_only:
        found = found.where("doc_id > first")
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("shared"))


def remove_repeated(docs: DataFrame, window: int = WINDOW, doublings: int = 2, keep_spacing: bool = False,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Take out the words that lie in a window which a document with a smaller id has, too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, a row for each
    row of ``docs``.  ``kept`` has the remaining words with one space between
    them or, with ``keep_spacing``, the text without the removed words and the
    white space after them.  Windows are judged on the given texts, so a passage
    stays where it stands first.  A null text has no words.  Rows without an id
    stay whole and do not count as earlier ones; rows with the same id are not
    earlier than each other.  The columns in ``carry`` follow as they are; others
    are not read.
    """
    texts = docs.select("doc_id", "text", *[F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)])
    carried = texts.schema.fields[2:]
    lengths = level_lengths(window, doublings)
    shared, before = None, None
    for length in lengths:
        # The same join at every level and at the end, in one job, so that all use one shuffle of the texts.
        source = texts if shared is None else texts.join(shared, "doc_id", "left")
        shared = _shared(_occurrences(source, window, length, before), earlier_only=length == window)
        before = length

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            raw = raw_texts(part.column("text"))
            windows = _Windows(raw, window)
            hit = windows.starts[windows.among(window, part.column("shared"))]
            n = len(windows.words)
            covered = np.cumsum(np.bincount(hit, minlength=n + 1) - np.bincount(hit + window, minlength=n + 1))[:n] > 0
            removed = np.add.reduceat(np.r_[covered, False], windows.first[:-1], dtype=np.int64)
            sizes = np.diff(windows.first)
            removed[sizes == 0] = 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(removed),
                 pa.array(_kept(raw, covered, windows.first, removed, keep_spacing), pa.string()),
                 *[part.column(f.name) for f in carried]],
                ["doc_id", "n_words", "n_removed", "kept", *[f.name for f in carried]])

    schema = ["doc_id bigint, n_words bigint, n_removed bigint, kept string",
              *[f"{f.name} {f.dataType.simpleString()}" for f in carried]]
    cleaned = texts.join(shared, "doc_id", "left").mapInArrow(clean, ", ".join(schema))
    return cleaned.withColumnsRenamed({f.name: c for f, c in zip(carried, carry)})


def _kept(raw: list[bytes], covered: np.ndarray, first: np.ndarray, removed: np.ndarray, spacing: bool) -> list[str]:
    out = []
    for text, a, b, gone in zip(raw, first[:-1], first[1:], removed):
        if spacing and not gone:
            out.append(text.decode())
        elif gone == b - a:
            out.append("")
        elif spacing:
            _, starts, _, _ = word_spans([text])
            edges = np.r_[starts, len(text)]
            edges[0] = 0
            change = np.flatnonzero(np.diff(np.r_[True, covered[a:b], True]))
            out.append(b"".join(text[edges[i] : edges[j]] for i, j in change.reshape(-1, 2)).decode())
        else:
            words = text.split()
            if gone:
                words = [w for w, c in zip(words, covered[a:b].tolist()) if not c]
            out.append(b" ".join(words).decode())
    return out
