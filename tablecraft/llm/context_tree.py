"""Language-model scores by context-tree weighting over bytes.

Each byte is predicted bit by bit (eight binary decisions).  For every decision
the model mixes the Krichevsky-Trofimov estimates of the contexts of every
length, from none to ``DEPTH`` preceding bytes, with the weights of context-tree
weighting: how much better the longer contexts have coded the training bytes
than the shorter one.  Where training never met a context, the longest one that
it met stands in.

The model has every context of the training texts, however rare, so it grows
with them and stays a distributed table.  All contexts that end in the same
``SHARED`` bytes are weighed in one task.  Only the contexts of at most
``SHARED`` bytes, whose number the alphabet bounds, are weighed together and
sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import stored
from .textbytes import raw_texts, slices

#: Bytes of context, at most (a context and the byte after it fit into 64 bits).
DEPTH = 5
#: Contexts that end in the same so many bytes are weighed together.
SHARED = 2
#: Contexts with the byte after them that one task weighs, about.
_TASK_GRAMS = 400_000
#: Stands before and after each text; UTF-8 never holds this byte.
_END = 0xFF


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts, each after ``DEPTH`` end bytes, and where each starts (with the end of the last)."""
    gap = bytes([_END]) * DEPTH
    joined = np.frombuffer(gap + gap.join(t.lower() for t in texts) + gap, np.uint8)
    starts = np.cumsum([DEPTH] + [len(t) + DEPTH for t in texts])
    return joined, starts


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends, it and the ``DEPTH`` bytes before it as one integer; each text's first."""
    joined, starts = _joined(texts)
    codes = np.zeros(len(joined) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        codes = (codes << 8) | joined[k : len(joined) - DEPTH + k]
    keep = np.ones(len(joined), bool)  # of the end bytes after a text only the first is predicted
    for k in range(1, DEPTH):
        keep[starts[1:] - DEPTH + k] = False
    return codes[keep[DEPTH:]], starts[:-1] - DEPTH - (DEPTH - 1) * np.arange(len(texts))


def count_contexts(docs: DataFrame) -> DataFrame:
    """``gram`` (context and next byte as one integer) and ``n`` over all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, held = [], [], 0
        def merged():
            keys, where = np.unique(np.concatenate(grams), return_inverse=True)
            return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)
        for part in slices(batches, "text"):
            g, n = np.unique(text_grams(raw_texts(part.column("text")))[0], return_counts=True)
            grams.append(g)
            counts.append(n)
            held += len(g)
            if held > 4_000_000:
                keys, sums = merged()
                grams, counts, held = [keys], [sums], 0
                if len(keys) > 2_000_000:
                    yield from _batches(gram=keys, n=sums)
                    grams, counts = [], []
        if grams:
            keys, sums = merged()
            yield from _batches(gram=keys, n=sums)

    return docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    return iter(pa.table(columns).to_batches(100_000))


#: Decisions on one bit after contexts of one length: length, sorted keys (context and the bits before), zeros, ones.
Decisions = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _levels(grams: np.ndarray, n: np.ndarray, shortest: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Length, sorted grams and counts of the contexts of each length from ``DEPTH`` down to ``shortest``."""
    out = []
    for length in range(DEPTH, shortest - 1, -1):
        grams, where = np.unique(grams & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        n = np.bincount(where, n, len(grams))
        out.append((length, grams, n))
    return out


def _decisions(length: int, grams: np.ndarray, n: np.ndarray, bit: int) -> Decisions:
    keys = grams >> (8 - bit)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ones = np.add.reduceat(n * ((grams >> (7 - bit)) & 1), first)
    return length, keys[first], np.add.reduceat(n, first) - ones, ones


def _shorter(level: Decisions, bit: int) -> Decisions:
    """The decisions after the contexts one byte shorter."""
    length, keys, zeros, ones = level
    keys, where = np.unique(keys & ((1 << 8 * (length - 1) + bit) - 1), return_inverse=True)
    return length - 1, keys, np.bincount(where, zeros, len(keys)), np.bincount(where, ones, len(keys))


def weigh(levels: list[Decisions], bit: int, deeper: np.ndarray | None = None) -> tuple[list, np.ndarray | None]:
    """Weigh contexts, given from the longest to the shortest, against the longer ones.

    ``deeper`` is the log of the weighted probability of what followed the
    contexts one byte longer than the first level's (none at full depth).
    Returns length, keys, own weight and chance of a one for each level, the
    shortest first, and ``deeper`` of the last level.
    """
    found = []
    for k, (length, keys, zeros, ones) in enumerate(levels):
        if k:
            at = np.searchsorted(keys, levels[k - 1][1] & ((1 << 8 * length + bit) - 1))
            deeper = np.bincount(at, weighted, len(keys))
        weighted = estimated = _block_log(zeros, ones)
        own = np.ones(len(keys))
        if deeper is not None:
            weighted = np.logaddexp(estimated, deeper) - log(2)
            own = np.exp(np.minimum(0, estimated - weighted - log(2)))
        found.append((length, keys, own, (ones + 0.5) / (zeros + ones + 1)))
    return found[::-1], deeper


def _chance_of_one(asked: np.ndarray, levels: list, bit: int) -> np.ndarray:
    """The mixed chance that this bit of each asked gram's last byte is a one."""
    mixed, free, last = np.zeros(len(asked)), np.ones(len(asked)), np.full(len(asked), 0.5)
    for length, keys, own, chance in levels:
        node = (asked >> (8 - bit)) & ((1 << 8 * length + bit) - 1)
        at = np.minimum(np.searchsorted(keys, node), len(keys) - 1)
        met = keys[at] == node
        weight = np.where(met, own[at], 0.0)
        last = np.where(met, chance[at], last)
        mixed += free * weight * last
        free *= 1 - weight
    return mixed + free * last


def gram_log10(grams: np.ndarray, n: np.ndarray, short: list[list]) -> np.ndarray:
    """log10 probability of the last byte of each gram after the others.

    ``n`` is how often training met it.  All grams of training whose contexts end
    like one of these must be among them; ``short`` has the weighed contexts of at
    most ``SHARED`` bytes for each bit.
    """
    met = n > 0
    levels = _levels(grams[met], n[met], SHARED + 1) if met.any() else []
    out = np.zeros(len(grams))
    for bit in range(8):
        longer, _ = weigh([_decisions(*level, bit) for level in levels], bit)
        chance = _chance_of_one(grams, short[bit] + longer, bit)
        out += np.log10(np.where((grams >> (7 - bit)) & 1, chance, 1 - chance))
    return out


_SMALL = 1 << 12
_LOG_HALF = np.array([lgamma(k + 0.5) for k in range(_SMALL)])
_LOG_WHOLE = np.array([lgamma(k + 1.0) for k in range(_SMALL)])


def _log_gamma(n: np.ndarray, table: np.ndarray, shift: float) -> np.ndarray:
    """Log of the gamma function at ``n + shift``: from the table, or by Stirling's series."""
    out = table[np.minimum(n, _SMALL - 1).astype(np.int64)]
    large = n >= _SMALL
    x = n[large] + shift
    out[large] = (x - 0.5) * np.log(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return out


def _block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return (_log_gamma(zeros, _LOG_HALF, 0.5) + _log_gamma(ones, _LOG_HALF, 0.5)
            - _log_gamma(zeros + ones, _LOG_WHOLE, 1.0) - log(pi))


def _by_ending(grams: DataFrame, rows: int) -> DataFrame:
    """Deal out grams so that contexts with the same last ``SHARED`` bytes are in one partition."""
    ending = F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return grams.repartition(rows // _TASK_GRAMS + 8, ending)


def _whole(batches: Iterator[pa.RecordBatch], *columns: str) -> tuple[np.ndarray, ...]:
    parts = [[b.column(c).to_numpy() for c in columns] for b in batches if b.num_rows]
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else (np.empty(0, np.int64),) * len(columns)


@dataclass
class ContextTree:
    """The model: how often each context stood before each byte, and the weighed short contexts for each bit."""

    grams: DataFrame
    size: int
    short: list[list]

    def log10(self, asked: DataFrame) -> DataFrame:
        """The rows of ``asked`` (``gram`` and ``block``) with the ``log10`` probability of each gram.

        A block is a number of 0 or more that tells for whom a gram is asked, 0 if left out.  Training and asked grams
        meet in one shuffle.
        """
        if "block" not in asked.columns:
            asked = asked.withColumn("block", F.lit(0).cast("bigint"))
        # one number says how often training met a gram or, below 0, which block asks for it
        every = self.grams.select("gram", "n").unionByName(asked.select("gram", (-1 - F.col("block")).alias("n")))
        short = asked.sparkSession.sparkContext.broadcast(self.short)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, n = _whole(batches, "gram", "n")
            grams, where = np.unique(rows, return_inverse=True)
            log10 = gram_log10(grams, np.bincount(where, np.maximum(n, 0), len(grams)), short.value)
            wanted = n < 0
            # seven digits are enough for sums over a text, and shuffled rows compress better with them
            yield from _batches(block=-1 - n[wanted], gram=rows[wanted],
                                log10=log10[where[wanted]].astype(np.float32).astype(float))

        return _by_ending(every, self.size + asked.count()).mapInArrow(look_up, "block bigint, gram bigint, log10 double")


def learn_context_tree(docs: DataFrame) -> ContextTree:
    """Learn the model from all texts of ``docs`` (null counts as empty)."""
    grams = stored(count_contexts(docs), "contexts")
    size = grams.count()

    def weigh_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = _whole(batches, "gram", "n")
        levels = _levels(found, n, SHARED) if len(found) else []
        for bit in range(8 if levels else 0):
            decisions = [_decisions(*level, bit) for level in levels]
            _, deeper = weigh(decisions, bit)
            _, keys, zeros, ones = decisions[-1]
            yield from _batches(bit=np.full(len(keys), bit, np.int32), key=keys, zeros=zeros, ones=ones, deeper=deeper)

    rows = _by_ending(grams, size).mapInArrow(
        weigh_long, "bit int, key bigint, zeros double, ones double, deeper double").toArrow()
    bits, *columns = (rows.column(c).to_numpy() for c in ("bit", "key", "zeros", "ones", "deeper"))
    short = []
    for bit in range(8):
        keys, zeros, ones, deeper = (c[bits == bit] for c in columns)
        order = np.argsort(keys)
        levels = [(SHARED, keys[order], zeros[order], ones[order])]
        for _ in range(SHARED):
            levels.append(_shorter(levels[-1], bit))
        short.append(weigh(levels, bit, deeper[order])[0] if len(keys) else [])
    return ContextTree(grams, size, short)
