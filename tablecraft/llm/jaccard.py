"""Groups of documents whose sets of word n-grams are similar (Jaccard).

The join is exact.  Two sets with a similarity of at least ``t`` differ in at
most ``k = (1 - t) / (1 + t) * (sum of sizes)`` elements.  Sizes are cut into
bands, so that k is nearly the same for the sets that meet.  A hash deals all
possible elements into ``k + 1`` segments.  By the pigeonhole principle two
similar sets have equal subsets in one segment at least, and a hash of that
subset is the key under which they meet.

Segments where a set has nothing say nothing, and as keys they would be very
common.  They are left out, and the set pays for each with another segment in
which one difference is allowed: there its keys are the subset and all subsets
with one element less.

Sets that meet can still be far apart.  Each set has a profile: for each of
``64 * PROFILE`` parts of all possible elements one bit, whether it has an odd
number of them.  Two sets differ in as many elements as their profiles do in bits,
or more, which rules out most pairs before their texts are read.

Equal sets are one node.  Each key has a centre, one of its sets, and each set is first
compared with one centre.  Where groups still meet under a key, one set of each is
compared with one of the largest group.  At last the sets outside the largest group of
a key are compared with those of other groups there.  So a large group of near copies
takes about one comparison a set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import broadcast_if_small, ensure_checkpoint_dir, stored
from .components import connected_components
from .textbytes import mix, raw_texts, sequence_hashes, slices, word_hashes


#: Rounds that compare one set of each group, at most; what they leave apart is compared whole.
ROUNDS = 1
#: 64-bit integers in the profile of a set.
PROFILE = 32
#: 64-bit integers in its short form, which most pairs are judged by.
SHORT = 8


def shingle_sets(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams (hashes) of each text, A-Z taken as a-z, and each text's first (plus the total).

    A text with fewer words has one element, the whole sequence; a text without words has none.
    """
    words, first = word_hashes([t.lower() for t in texts])
    sizes = np.diff(first)
    grams = sequence_hashes(words, length)
    count = np.where(sizes >= length, sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][owner]
    grams = grams[at]
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    if len(short):
        whole = [sequence_hashes(words[first[k] : first[k + 1]], int(sizes[k]), seed=2)[0] for k in short]
        grams, owner = np.r_[grams, np.array(whole, np.uint64)], np.r_[owner, short]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][: len(grams)]
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    out = np.zeros(groups, np.uint64)
    np.add.at(out, group, values)
    return out


def set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return mix(_sums(mix(grams + np.uint64(11)), owner, len(first) - 1) + np.diff(first).astype(np.uint64))


def profiles(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``PROFILE`` integers for each set, whose bits say which parts of all possible elements it has an odd number of."""
    out = np.zeros((len(first) - 1) * PROFILE, np.uint64)
    part = mix(grams + np.uint64(41)) % np.uint64(64 * PROFILE)
    place = np.repeat(np.arange(len(first) - 1), np.diff(first)) * PROFILE + (part >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(out, place, np.uint64(1) << (part & np.uint64(63)))
    return out.view(np.int64)


def meeting_keys(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set such that similar, unequal sets share one, and each key's set."""
    sizes = np.diff(first)
    ratio = 100 / percent
    # A band ends at the square of the ratio that similar sets' sizes have at most, so about half of the sets
    # can also be similar to sets of the next band, where they are the smaller ones.
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(ratio) / 2 + 1e-9).astype(np.int64)
    keys, owners = [], []
    for step in (0, 1):
        scheme = band + step
        largest = np.ceil(ratio ** (2 * scheme + 2) + 1e-6)
        segments = np.floor(2 * largest * (100 - percent) / (100 + percent) + 1e-9).astype(np.int64) + 1
        segments[(sizes == 0) | (segments < 2)] = 0
        if step:
            segments[sizes * ratio < ratio ** (2 * scheme) - 1e-6] = 0
        k, o = _scheme_keys(grams, first, scheme, segments)
        keys.append(k)
        owners.append(o)
    return np.concatenate(keys), np.concatenate(owners)


def _scheme_keys(grams: np.ndarray, first: np.ndarray, scheme: np.ndarray,
                 segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    used = segments[owner] > 0
    grams, owner = grams[used], owner[used]
    offset = np.cumsum(segments) - segments
    segment = offset[owner] + (mix(grams + np.uint64(23)) % segments[owner].astype(np.uint64)).astype(np.int64)
    total = int(segments.sum())
    value = mix(grams + np.uint64(31))
    subset, count = _sums(value, segment, total), np.bincount(segment, minlength=total)
    holder = np.repeat(np.arange(len(segments)), segments)
    name = mix((scheme[holder].astype(np.uint64) << np.uint64(40)) + (np.arange(total) - offset[holder]).astype(np.uint64))
    full = count > 0
    keys, owners = [mix(subset[full] ^ name[full])], [holder[full]]

    # One difference is allowed in the first segments, until as many of them hold two elements as segments are empty.
    empty = np.bincount(holder[~full], minlength=len(segments))
    two = np.r_[0, np.cumsum(count >= 2)]
    paid = (two[:-1] - two[offset[holder]]) < empty[holder]
    loose = name + np.uint64(1)
    keys.append(mix(subset[paid & full] ^ loose[paid & full]))
    owners.append(holder[paid & full])
    less = paid[segment] & (count[segment] >= 2)
    keys.append(mix((subset[segment[less]] - value[less]) ^ loose[segment[less]]))
    owners.append(owner[less])
    return np.concatenate(keys), np.concatenate(owners)


def _described(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``n_shingles``, ``node`` (hash of the set, null if empty) and ``profile`` of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, first = shingle_sets(raw_texts(part.column("text")), length)
            sizes = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_id"), pa.array(sizes), pa.array(set_ids(grams, first).view(np.int64), mask=sizes == 0),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * PROFILE), pa.array(profiles(grams, first)))],
                ["doc_id", "text_id", "n_shingles", "node", "profile"])

    return docs.mapInArrow(describe, "doc_id bigint, text_id bigint, n_shingles bigint, node bigint, profile array<bigint>")


def _about() -> Column:
    """What pairs of sets are judged by: the size, the profile, and a short one whose parts are joined parts of it."""
    short = [reduce(Column.bitwiseXOR, [F.get("profile", F.lit(k)) for k in range(j, PROFILE, SHORT)]).alias(f"short_{j}")
             for j in range(SHORT)]
    return F.struct(F.col("n_shingles").alias("size"), "profile", *short)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the profiles of two sets (made by ``_about``) leave room for the similarity."""
    apart = F.zip_with(f"{a}.profile", f"{b}.profile", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    allowed = (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent)
    by_size = F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) * (100 + percent) <= allowed
    # Plain fields are compiled, unlike functions over arrays.
    roughly = sum((F.bit_count(F.col(f"{a}.short_{j}").bitwiseXOR(F.col(f"{b}.short_{j}"))) for j in range(SHORT)), F.lit(0))
    return by_size & (roughly * (100 + percent) <= allowed) & (F.aggregate(apart, F.lit(0), lambda total, x: total + x) * (100 + percent) <= allowed)


def _keyed(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``key`` and ``node`` for every key of every set; sets that a slice of the table repeats count once there."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, first = shingle_sets(raw_texts(part.column("text")), length)
            nodes = set_ids(grams, first)
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            kept = np.repeat(once, np.diff(first))
            first = np.r_[0, np.cumsum(np.diff(first)[once])]
            keys, owner = meeting_keys(grams[kept], first, percent)
            nodes = nodes[once][owner]
            for k in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[k : k + 100_000].view(np.int64)), pa.array(nodes[k : k + 100_000].view(np.int64))],
                    ["key", "node"])

    # Both uses of the keys need this condition; stated here, it does not set their plans apart.
    return docs.select("text").mapInArrow(find, "key bigint, node bigint").where("key is not null")


def _similar(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough, counted exactly from the whole texts."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "of_a"):
            a, b = (shingle_sets(raw_texts(part.column(c)), length) for c in ("of_a", "of_b"))
            sizes = np.diff(a[1]), np.diff(b[1])
            apart = [grams ^ mix(np.repeat(np.arange(part.num_rows), n).astype(np.uint64))
                     for (grams, _), n in zip((a, b), sizes)]  # elements of different pairs never match
            owner = np.repeat(np.arange(part.num_rows), sizes[0])
            both = np.bincount(owner[np.isin(apart[0], apart[1])], minlength=part.num_rows)
            yield part.filter(pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both))).select(["a", "b"])

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("of_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(verify, "a bigint, b bigint")


def _texts_of(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``text`` of one document for each set in ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select(
        "node", F.col("source.doc_id").alias("source_id"), F.col("source.text_id").alias("text_id"))
    # An id may be null or stand on different texts, so the text's hash has to match, too.
    wanted = broadcast_if_small(stored(wanted, "similar-groups"))
    named = texts.join(wanted, (texts["text_id"] == wanted["text_id"]) & texts["doc_id"].eqNullSafe(wanted["source_id"]))
    return stored(named.dropDuplicates(["node"]).select("node", "text"), "similar-groups")


def _near(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that may be similar by what ``about`` (``node``, ``about``) says of their sets."""
    of_a, of_b = (about.select(F.col("node").alias(c), F.col("about").alias(f"about_{c}")) for c in "ab")
    return pairs.join(of_a, "a").join(of_b, "b").where(_may_be_similar("about_a", "about_b", percent)).select("a", "b")


def _groups_of_keys(meeting: DataFrame, groups: DataFrame, number: int) -> DataFrame:
    """``key``, ``component`` and ``one`` of its sets for each group under a key where groups meet, beside the ``largest``.

    Another ``number`` draws other sets.
    """
    drawn = stored(_placed(meeting, groups).groupBy("key", "component").agg(
        F.count("*").alias("sets"), F.min_by("node", F.xxhash64("node", F.lit(number))).alias("one")), "similar-groups")
    largest = drawn.groupBy("key").agg(
        F.max(F.struct("sets", "component", "one")).alias("largest"), F.count("*").alias("n")).where("n > 1")
    return drawn.join(largest.drop("n"), "key")


def _placed(meeting: DataFrame, groups: DataFrame) -> DataFrame:
    return meeting.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))


def _apart(meeting: DataFrame, groups: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets that share a key, are in different groups and may be similar.

    One of them at least is outside the largest group of the key, so only such sets are compared with all others.
    """
    largest = _groups_of_keys(meeting, groups, 0).select("key", F.col("largest.component").alias("main")).distinct()
    placed = stored(_placed(meeting, groups).join(largest, "key").join(about, "node"), "similar-groups")
    named = lambda c: placed.select("key", "main", *[F.col(x).alias(f"{x}_{c}") for x in ("node", "component", "about")])
    one, two = named("a").where("component_a != main").drop("main"), named("b")
    once = (F.col("component_b") == F.col("main")) | (F.col("node_a") < F.col("node_b"))
    met = one.join(two, "key").where((F.col("component_a") != F.col("component_b")) & once)
    return met.where(_may_be_similar("about_a", "about_b", percent)).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, text_ids: bool = False) -> DataFrame:
    """The group of each document under "at least ``percent`` % similar, directly or through others".

    Returns ``doc_id``, ``n_shingles`` (size of its set of ``length``-word
    n-grams) and ``component_id``, the smallest id in its group, a row for each
    row of ``docs``; with ``text_ids`` also ``text_id``, the xxhash64 of its text.  Texts without words (or null) are alone.  Rows without an
    id are grouped, too, but never name a group.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    members = stored(_described(texts, length), "similar-groups")

    # Both the aggregation and the join use this one shuffle.
    dealt = _keyed(texts, length, percent).repartition("key")
    ranges = dealt.groupBy("key").agg(
        F.min("node").alias("centre"), F.max("node").alias("last"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("mixed"), F.sum(F.shiftright("node", 33)).alias("sum")).where("centre < last")
    # Similar sets meet under many keys; of keys under which the same sets meet, one is enough.
    enough = ranges.groupBy("centre", "last", "n", "mixed", "sum").agg(F.min("key").alias("key"))
    meeting = stored(dealt.join(enough.select("key", "centre"), "key").distinct(), "similar-groups")

    nodes = stored(members.groupBy("node").agg(
        F.min("doc_id").alias("first"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("source"),
        F.first(_about()).alias("about")), "similar-groups")
    about = nodes.select("node", "about")
    first_try = meeting.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    # Most sets of a group come together through their smallest centre.
    tried = stored(_near(first_try, about, percent).groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "similar-groups")
    links = stored(_similar(tried, _texts_of(tried, nodes, texts), length, percent), "similar-groups")
    groups = connected_components(links)

    for number in range(ROUNDS):
        largest = _groups_of_keys(meeting, groups, number)
        met = largest.where("component != largest.component").select(
            F.least("one", "largest.one").alias("a"), F.greatest("one", "largest.one").alias("b")).distinct()
        met = stored(_near(met.join(tried, ["a", "b"], "left_anti"), about, percent), "similar-groups")
        more = stored(_similar(met, _texts_of(met, nodes, texts), length, percent), "similar-groups")
        tried = tried.unionByName(met)
        if more.isEmpty():
            break
        links = links.unionByName(more)
        groups = connected_components(links)

    rest = stored(_apart(meeting, groups, about, percent), "similar-groups").join(tried, ["a", "b"], "left_anti")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(_similar(rest, _texts_of(rest, nodes, texts), length, percent)))

    labelled = nodes.where("node is not null").join(groups, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("node", "component_id")
    return members.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *["text_id"] * text_ids)
