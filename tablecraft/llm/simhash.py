"""SimHash fingerprints of texts, and a search for near ones.

Every pair of neighbouring words of a text is hashed to ``BITS`` bits.  Each
occurrence votes for or against each bit, so that frequent pairs weigh more; the
signs of the sums are the fingerprint.  Texts that share most pairs differ in few
bits: the share of different bits estimates the angle between the texts' vectors
of pair counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import broadcast_if_small, stored
from .textbytes import mix, raw_texts, slices, word_hashes

BITS = 128
#: Bits in which near fingerprints differ at most: texts with about one word in a hundred changed.
RADIUS = 5
#: Votes that fit into one byte.
_BYTEFUL = 255


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """The fingerprint of each text, ``BITS // 8`` bytes a row; a text without words has zeros alone."""
    words, first = word_hashes(texts)
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    if not len(words):
        return out
    last = np.r_[words[1:], np.uint64(0)]
    last[first[1:][first[1:] > first[:-1]] - 1] = 0  # the last word of a text stands alone
    terms = mix(words * np.uint64(0x9E3779B97F4A7C15) + last)
    lengths = np.diff(first)
    # Up to 255 votes are summed in single bytes, eight at a time; these sums are then added up for each text.
    parts = -(-lengths // _BYTEFUL)
    owner = np.repeat(np.arange(len(texts)), parts)
    starts = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * _BYTEFUL
    sums = np.empty((len(starts), BITS), np.uint8)
    for k in range(0, len(starts), 512):
        some = starts[k : k + 512]
        part = terms[some[0] : starts[k + 512] if k + 512 < len(starts) else len(terms)]
        hashes = np.stack([mix(part + np.uint64(j * 0x632BE59BD9B4E019 % 2**64)) for j in range(BITS // 64)], 1)
        votes = np.unpackbits(hashes.view(np.uint8), axis=1).view(np.uint64)
        sums[k : k + 512] = np.add.reduceat(votes, some - some[0], axis=0).view(np.uint8)
    full = np.flatnonzero(lengths)
    total = np.add.reduceat(sums.astype(np.int32), (np.cumsum(parts) - parts)[full], axis=0)
    out[full] = np.packbits(2 * total > lengths[full, None], axis=1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the angle that the different bits of two fingerprints stand for, 0 from a right angle on."""
    different = np.unpackbits(a ^ b, axis=1).sum(1)
    return np.maximum(0.0, np.cos(np.pi * different / BITS))


def fingerprint_texts(docs: DataFrame, columns: list[str], near: list[tuple[str, str]] = ()) -> DataFrame:
    """Replace each text column by its fingerprint in hexadecimal digits; null texts count as empty.

    For each pair of ``near`` a column ``near_<second>`` holds the likeness (0 to
    1) of the two columns' fingerprints.  Columns not in ``columns`` stay.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{c}` string" for c in columns] + [f"`near_{b}` double" for _, b in near])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, columns[0]):
            texts = {c: raw_texts(part.column(c)) for c in columns}
            place = {t: k for k, t in enumerate(set().union(*texts.values()))}  # equal texts are voted on once
            prints = fingerprints(list(place))
            found = {c: prints[[place[t] for t in texts[c]]] for c in columns}
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name) for f in kept]
                + [pa.array([row.tobytes().hex() for row in found[c]]) for c in columns]
                + [pa.array(likeness(found[a], found[b])) for a, b in near],
                [f.name for f in kept] + columns + [f"near_{b}" for _, b in near])

    return docs.mapInArrow(vote, schema)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document in descending order of id.

    The last document's next one is the first.  Rows with the same id follow
    each other in the order of a hash of their texts; null ids come last.  The
    table is cut into ranges of ids, as many as shuffle partitions, and the
    first row of each range stands at the end of the range before it, too.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [k / parts for k in range(1, parts)] or [0.5]
    bounds = rows.agg(F.percentile_approx("doc_id", at, 100 * parts)).first()[0] or []
    splits = [-float("inf"), *sorted({float(b) for b in bounds} or {0.0}), float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))
    # descending ids have ascending ranges; null ids (the bucket after all others) come last
    turned = F.when(F.col("doc_id").isNull(), F.lit(len(splits))).otherwise(len(splits) - F.col("range")).cast("int")
    ranged = bucket.transform(rows.withColumn("place", number)).select("doc_id", "text", turned.alias("range"))
    heads = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.max("doc_id")).collect())
    moved = spark.createDataFrame(
        [(head, heads[k - 1][0]) for k, (_, head) in enumerate(heads)] or [(None, 0)], "head bigint, before int")
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text"), F.col("text")]
    repeated = (
        rows.join(F.broadcast(moved), F.col("doc_id").eqNullSafe(F.col("head")))
        .select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("guest"))
    )
    together = ranged.withColumn("guest", F.lit(False)).unionByName(repeated)
    window = Window.partitionBy("range").orderBy("guest", *order)
    return (together.withColumn("next_text", F.lead("text").over(window))
            .where("not guest").select("doc_id", "text", "next_text"))


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints of ``prints`` (``fingerprint``) within ``radius`` bits.

    The digits are dealt into ``radius + 2`` blocks.  Two fingerprints within the
    radius agree in two blocks at least, so each pair of blocks, put first, is
    one table to look up equal keys in.  Equal fingerprints count once; join
    the result with ``prints`` for their members.
    """
    blocks, digits = radius + 2, BITS // 4
    edges = [digits * k // blocks for k in range(blocks + 1)]
    cut = lambda k: F.substring("fingerprint", edges[k] + 1, edges[k + 1] - edges[k])
    keys = F.array(*[F.xxhash64(F.lit(i), F.lit(j), cut(i), cut(j)) for i, j in combinations(range(blocks), 2)])
    # shuffled as bytes and a hashed key, a third of the size of the digits
    table = prints.where("fingerprint is not null").select("fingerprint").distinct().select(
        F.unhex("fingerprint").alias("bits"), F.explode(keys).alias("key"))
    left, right = table.withColumnRenamed("bits", "a"), table.withColumnRenamed("bits", "b")
    pairs = left.join(right, "key").where("a < b").select(F.lower(F.hex("a")).alias("a"), F.lower(F.hex("b")).alias("b"))
    return pairs.withColumn("bits", different_bits(F.col("a"), F.col("b"))).where(F.col("bits") <= radius).distinct()


def count_near(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``prints`` with ``n_near``: how many other fingerprints of the table lie within ``radius`` bits of the row's own.

    Rows with equal fingerprints have equal counts and do not count for each
    other; a null fingerprint has none.  A column ``n_near`` of ``prints`` is replaced,
    others stay.  ``prints`` is read twice, so store it first if it is costly.
    """
    pairs = near_fingerprints(prints, radius)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end")).groupBy("end").agg(F.count("*").alias("n_near"))
    ends = broadcast_if_small(stored(ends, "near-fingerprints"))
    rows = prints.drop("n_near")
    found = rows.join(ends, rows["fingerprint"] == ends["end"], "left")
    return found.select(*[rows[f"`{c}`"] for c in rows.columns], F.coalesce(ends["n_near"], F.lit(0)).alias("n_near"))


def different_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    word = lambda c, k: F.conv(F.substring(c, k + 1, 8), 16, 10).cast("bigint")
    return sum((F.bit_count(word(a, k).bitwiseXOR(word(b, k))) for k in range(0, BITS // 4, 8)), F.lit(0))
