"""Ranked lexical search of many queries at once, sharing their common parts.

Queries of one subject share terms.  Instead of scoring each query by itself, terms
that the same queries use are summed once for each document, and pairs of such sums
that several queries need become sums of their own, until no pair is shared.  The
result is a directed acyclic graph of additions; every document's accumulators are
filled once along it and give its score for all queries.

A term is a run of ASCII letters and digits and of characters beyond ASCII, with A-Z
lower-cased.  Scores use integers throughout, so they do not depend on the order of
addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from .textbytes import raw_texts, slices

#: Queries evaluated together; more of them take further passes over the documents.
BLOCK_QUERIES = 2000
#: Bytes of one text that are cut into terms at a time, and cells of the accumulators of one step.
PIECE_BYTES, CELLS = 1 << 20, 4 << 20
#: Saturation and length normalisation, in hundredths and thousandths.
LENGTH_SHARE, SCALE = 75, 1_000_000_000

# every byte that belongs to no term becomes a space; A-Z become a-z
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a piece of the text at a time."""
    data = data.translate(_TERMS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass
class SharedSums:
    """The graph of additions for a block of queries.

    Leaf k is the term ``leaves[k][0]``, taken ``leaves[k][1]`` times.  Each of ``steps`` adds two
    accumulators into a new one; ``roots`` names each query's accumulator (-1: a query without terms).
    """

    leaves: list[tuple[bytes, int]]
    steps: list[tuple[int, int]]
    roots: list[int]


def share_sums(queries: list[Counter]) -> SharedSums:
    """Mine the term sets that ``queries`` share, and plan each shared sum once.

    In each round, accumulators that occur together in most queries are paired (a pair is made where each
    is the other's most frequent companion) and replaced by their sum in all queries that hold both, until
    no pair is left in two queries.  What then remains of a query is added up for it alone.
    """
    leaves = sorted({leaf for query in queries for leaf in query.items()})
    numbers = {leaf: k for k, leaf in enumerate(leaves)}
    uses = np.zeros((len(leaves), len(queries)), np.float32)
    for q, query in enumerate(queries):
        uses[[numbers[leaf] for leaf in query.items()], q] = 1
    names, steps = np.arange(len(leaves)), []
    while len(names) > 1:
        together = uses @ uses.T
        np.fill_diagonal(together, 0)
        best = together.argmax(axis=1)
        rows = np.arange(len(names))
        first = np.flatnonzero((together[rows, best] >= 2) & (best[best] == rows) & (rows < best))
        if not len(first):
            break
        second = best[first]
        shared = uses[first] * uses[second]
        uses[first] -= shared
        uses[second] -= shared
        made = len(leaves) + len(steps) + np.arange(len(first))
        steps += zip(names[first].tolist(), names[second].tolist())
        uses, names = np.concatenate([uses, shared]), np.concatenate([names, made])
        kept = uses.any(axis=1)
        uses, names = uses[kept], names[kept]
    roots = []
    for q in range(len(queries)):
        parts = names[uses[:, q] > 0].tolist() if len(names) else []
        root = parts[0] if parts else -1
        for part in parts[1:]:
            steps.append((root, part))
            root = len(leaves) + len(steps) - 1
        roots.append(root)
    return SharedSums(leaves, steps, roots)


def corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with at least one term, terms in all of them, and how many documents hold each word of ``vocabulary``.

    Each task sends one sum for each word at most; ``vocabulary`` maps words to 0, 1, 2 and so on.
    """
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 2, np.int64)
        for part in slices(batches, "text"):
            for text in raw_texts(part.column("text")):
                length, words = 0, set()
                for found in terms(text):
                    length += len(found)
                    words.update(map(vocabulary.get, found))
                words.discard(None)
                held[list(words)] += 1
                held[size] += length > 0
                held[size + 1] += length
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    held = np.zeros(size + 2, np.int64)
    for row in sums.collect():  # one row a word of the queries
        held[row.word] = row.n
    return int(held[size]), int(held[size + 1]), held[:size]


def term_weights(documents: int, held: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how rare each term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


def accumulate(plan: SharedSums, leaves: np.ndarray) -> np.ndarray:
    """The scores of all queries (a row each) from the leaves' sums (a row each, a column for each document)."""
    sums = np.empty((len(plan.leaves) + len(plan.steps) + 1, leaves.shape[1]), np.int64)
    sums[: len(plan.leaves)] = leaves
    sums[-1] = 0
    for k, (a, b) in enumerate(plan.steps, len(plan.leaves)):
        np.add(sums[a], sums[b], out=sums[k])
    return sums[plan.roots]


def _search_block(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """Each query's ``k`` best documents of each task: ``query`` (its number), ``doc_id`` and ``score``."""
    plan = share_sums([Counter(t for found in terms((q.text or "").encode()) for t in found) for q in queries])
    words = sorted({word for word, _ in plan.leaves})
    vocabulary = {word: n for n, word in enumerate(words)}
    documents, length, held = corpus_counts(docs, vocabulary)
    weights = term_weights(documents, held)
    leaf_words = np.array([vocabulary[word] for word, _ in plan.leaves], np.int64)
    leaf_times = np.array([times for _, times in plan.leaves], np.int64)[:, None]
    columns = max(1, CELLS // (len(plan.leaves) + len(plan.steps) + 1))

    def scores(texts: list[bytes]) -> np.ndarray:
        counts, sizes = np.zeros((len(texts), len(words)), np.int64), np.zeros(len(texts), np.int64)
        for d, text in enumerate(texts):
            for found in terms(text):
                sizes[d] += len(found)
                known = [w for w in map(vocabulary.get, found) if w is not None]
                counts[d] += np.bincount(known, minlength=len(words))
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // max(length, 1)
        d, w = np.nonzero(counts)
        tf = counts[d, w]
        counts[d, w] = weights[w] * (SCALE * tf // (1000 * tf + 8 * norm[d]))
        return accumulate(plan, counts.T[leaf_words] * leaf_times)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]  # (-score, id is null, id), the best k so far
        for part in slices(batches, "text"):
            ids, texts = part.column("doc_id").to_pylist(), raw_texts(part.column("text"))
            for low in range(0, len(texts), columns):
                found = scores(texts[low : low + columns])
                floor = np.array([-b[-1][0] if len(b) == k else 1 for b in best])[:, None]
                for q, d in zip(*(a.tolist() for a in np.nonzero(found >= floor))):
                    number = ids[low + d]
                    best[q].append((-int(found[q, d]), number is None, number if number is not None else 0))
                for q in np.flatnonzero((found >= floor).any(axis=1)).tolist():
                    best[q] = sorted(best[q])[:k]
        rows = [(q, None if null else number, -score) for q, b in enumerate(best) for score, null, number in b]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``queries`` has ``item_id`` and ``text``.  All documents are
    read whole, twice for each ``block`` of queries; only the queries of one block and counts of their terms pass
    through the driver.  Equal scores rank by ascending ``doc_id``, null last.  Only scores above 0 are returned, so
    null, empty or unmatched texts give no rows, nor does an empty table.  Queries that repeat both id and text count
    once; documents that repeat an id are ranked each by its own text.  Other columns are ignored.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    rows = queries.select("item_id", "text").distinct().toLocalIterator()
    result = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    while part := list(islice(rows, block)):
        numbers = docs.sparkSession.createDataFrame(
            [(n, q.item_id) for n, q in enumerate(part)], f"query bigint, item_id {id_type}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        best = _search_block(docs, part, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.unionByName(best.join(F.broadcast(numbers), "query").select(*result.columns))
    return result
