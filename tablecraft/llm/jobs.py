"""The operators of this package over the tables of a dataset folder.

Each function takes ``(spark, root)``, where ``root`` holds one Parquet table per
name, and covers every row and whole texts.  Where a model is learned, a fixed
part of the documents (by the crc32 of the id) is held out, so that results on it
measure the model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from ..sources.workspace import new_run_folder, stored
from . import (
    context_tree, jaccard, language, lexical_search, lm_scoring, mixing, neighbours, pieces, secrets, simhash, substrings,
    toxicity, warc,
)
from .textbytes import remainder_of_id


def _held_out(modulus: int, remainder: int):
    return (remainder_of_id(F.col("doc_id"), modulus) == remainder).alias("held_out")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` of four fifths of them."""
    docs = load(spark, root, "documents")
    held_out = _held_out(5, 0)
    texts, languages = language.training_windows(docs.where(~held_out))
    network = language.train_network(texts, languages) if texts else None
    return language.predict_languages(docs, network).select("doc_id", held_out, "lang_pred", "score")


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, with a check that they decode to the text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(load(spark, root, "documents"), pieces.load_model(path))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them, beside a word-frequency baseline."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = _held_out(5, 1)
    training = docs.where(~held_out)
    tree = context_tree.learn_context_tree(training)
    scored = lm_scoring.score_texts(docs, tree, lm_scoring.count_tokens(training))
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of every document."""
    mixed = mixing.mix_sources(load(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels of two thirds of them."""
    docs = load(spark, root, "documents")
    held_out = _held_out(3, 1)
    lexicon = toxicity.learn_lexicon(*toxicity.training_texts(docs, load(spark, root, "labels").where(~held_out)))
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out, "score", "predicted")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike it, the copy and the next document are.

    The edited copy ends with the first characters of the next document (in
    descending order of id) in place of the last third of its own.  ``n_near`` counts
    the other fingerprints of documents that are nearly the same.
    """
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third))
    docs = simhash.with_next(load(spark, root, "documents")).select(
        "doc_id", length.cast("bigint").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        F.col("text").alias("fingerprint"), edited.alias("edited_fingerprint"), F.col("next_text").alias("next"))
    prints = simhash.fingerprint_texts(
        docs, ["fingerprint", "edited_fingerprint", "next"],
        near=[("fingerprint", "edited_fingerprint"), ("fingerprint", "next")],
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             F.col("near_edited_fingerprint").alias("near_edited"), "near_next")
    return simhash.count_near(stored(prints, "fingerprints"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the words of 13-word windows that a document with a smaller id has, too."""
    cleaned = substrings.remove_repeated(load(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85 % similar."""
    return jaccard.similar_groups(load(spark, root, "documents"), length=4, percent=85)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one (by id), among all."""
    rows = load(spark, root, "embeddings")
    return neighbours.nearest(rows, rows.where("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into web archives, read them back, and report each capture."""
    folder = new_run_folder(spark, "archives")
    warc.write_captures(load(spark, root, "pages"), folder)
    captures = warc.assemble(warc.read_records(spark, folder, payloads=False))
    return captures.select(
        F.col("metadata")["page-id"].cast("bigint").alias("page_id"),
        F.col("response.length").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("metadata")["revisited-page-id"].cast("bigint").alias("refers_to"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: how many of each basic kind, a digest of their places, and all places."""
    found = secrets.find_secrets(load(spark, root, "documents"))
    basic = [rule.kind for rule in secrets.BASE_RULES]
    of_kinds = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in basic]
    places = secrets.span_text(of_kinds(*basic))
    return found.select("doc_id", *counts, F.sha2(places.cast("binary"), 256).alias("base_sha256"),
                        secrets.span_text("spans").alias("spans"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item by weighted terms, to find leaked items."""
    return lexical_search.search(load(spark, root, "documents"), load(spark, root, "benchmark"))
