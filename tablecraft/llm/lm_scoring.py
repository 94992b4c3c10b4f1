"""Scores of whole texts under a context-tree model, beside a word-frequency baseline.

Tokens are the lower-cased (A-Z) words of a text and one end mark.  The baseline
gives a token that training held ``c`` times log10((c + 0.5) / (N + 0.5 (V + 1))),
with N training tokens of V kinds.

The counts of all words stay in a distributed table.  Only frequent words (at
least ``1 / FREQUENT`` of all tokens, so at most ``FREQUENT`` of them) are looked
up in place, where most of the tokens of any text are; the others are joined.

The context-tree model is a distributed table, too.  Texts are dealt out in blocks
of about ``BLOCK_BYTES``; each block asks once for every distinct run of bytes that
it holds, and scores its texts with the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import ensure_checkpoint_dir, stored
from .context_tree import ContextTree, text_grams
from .textbytes import mix, raw_texts, slices, word_hashes

#: A word is frequent if one in so many training tokens is that word.
FREQUENT = 1 << 17
#: Bytes of the texts that are scored together, about.
BLOCK_BYTES = 24 << 20
#: The end mark among the word hashes.
_END = np.uint64(0)
_MERGE_AT = 3_000_000


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, at each text's end, the end mark; each token's text."""
    words, firsts = word_hashes([t.lower() for t in texts])
    tokens = np.insert(words, firsts[1:], _END)
    return tokens, np.repeat(np.arange(len(texts)), np.diff(firsts) + 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` (hash of the token) and ``n`` over all texts of ``docs``."""

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        words, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return words, np.bincount(where, np.concatenate([p[1] for p in parts]), len(words)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in slices(batches, "text"):
            parts.append(np.unique(_tokens(raw_texts(part.column("text")))[0], return_counts=True))
            held += len(parts[-1][0])
            if held > _MERGE_AT:
                yield from _rows(*merged(parts))
                parts, held = [], 0
        if parts:
            yield from _rows(*merged(parts))

    def _rows(words: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(words), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[k : k + 100_000].view(np.int64)), pa.array(n[k : k + 100_000])], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, tree: ContextTree, counts: DataFrame) -> DataFrame:
    """Token counts and log10 probabilities of every whole text of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training held),
    ``train_tokens``, ``base_score`` and ``score``, a row for each row of
    ``docs``.  A null text counts as empty: it has one token, its end.  Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    found = counts.where(F.col("n") * FREQUENT >= total).toArrow()
    frequent = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], found.column("n").to_numpy()[order]))
    scale = float(np.log10(total + 0.5 * (kinds + 1)))

    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    texts = docs.select(block, "doc_id", "text")

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        grams = [np.unique(text_grams(raw_texts(part.column("text")))[0]) for part in slices(texts.to_batches(), "text")]
        grams = np.unique(np.concatenate(grams))
        return pa.table({"block": pa.repeat(key[0], len(grams)), "gram": grams})

    asked = stored(texts.groupBy("block").applyInArrow(ask, "block bigint, gram bigint"), "asked")
    answers = tree.log10(asked)

    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, number = shared.value
        grams, log10 = answers.column("gram").combine_chunks(), answers.column("log10").to_numpy()
        # numbered by id and text, so a repeated task gives its texts the same numbers
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        row, out = key[0].as_py() << 32, []
        for part in slices(texts.to_batches(), "text"):
            texts = raw_texts(part.column("text"))
            codes, firsts = text_grams(texts)
            scores = np.add.reduceat(log10[pc.index_in(pa.array(codes), grams).to_numpy()], firsts)
            tokens, owner = _tokens(texts)
            at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
            known = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
            base = np.bincount(owner[known], np.log10(number[at[known]] + 0.5), len(texts)).astype(float)
            rest, text = tokens[~known], owner[~known]
            sort = np.lexsort((rest, text))
            rest, text = rest[sort], text[sort]
            first = np.flatnonzero(np.r_[True, (rest[1:] != rest[:-1]) | (text[1:] != text[:-1])][: len(rest)])
            times = np.diff(np.r_[first, len(rest)])
            rows = row + np.arange(len(texts))
            row += len(texts)
            ids = part.column("doc_id")
            n = len(texts)
            out.append(pa.RecordBatch.from_arrays([  # one summary row a text, dealt out by its number
                pa.array(rows), ids, pa.array(mix(rows.view(np.uint64)).view(np.int64)), pa.nulls(n, pa.int64()),
                pa.array(np.bincount(owner, minlength=n)), pa.array(np.bincount(owner[known], minlength=n)),
                pa.array(base), pa.array(scores)], _COLUMNS))
            m = len(first)
            out.append(pa.RecordBatch.from_arrays([
                pa.array(rows[text[first]]), ids.take(pa.array(text[first])), pa.array(rest[first].view(np.int64)),
                pa.array(times), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()),
                pa.nulls(m, pa.float64())], _COLUMNS))
        return pa.Table.from_batches(out)

    schema = ("row bigint, doc_id bigint, word bigint, times bigint, tokens bigint, known bigint, base double, "
              "score double")
    rare = counts.where(F.col("n") * FREQUENT < total)
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    joined = scored.join(rare, "word", "left")
    seen = F.when(F.col("n").isNotNull(), F.col("times"))
    part = F.coalesce("base", F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("tokens").alias("n_tokens"),
        (F.max("known") + F.coalesce(F.sum(seen), F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.sum(part) - F.max("tokens") * scale).alias("base_score"),
        F.max("score").alias("score"),
    ).drop("row")


_COLUMNS = ["row", "doc_id", "word", "times", "tokens", "known", "base", "score"]
