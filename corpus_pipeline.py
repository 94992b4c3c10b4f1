"""From raw documents to the token ids of a training corpus.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)``, where
``root`` is the dataset folder for tables beside the documents, and returns the
documents for the next step, with the same columns; the last returns token ids.
``run`` applies them all and writes what each step keeps to the shared checkpoint
folder, so that a lost executor costs one step's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import jaccard, mixing, pieces, substrings, toxicity
from tablecraft.sources.tables import load
from tablecraft.sources.workspace import broadcast_if_small, new_run_folder

#: Words that a passage must share with an earlier document to be cut out.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a lexicon learned from ``labels`` finds toxic."""
    lexicon = toxicity.learn_lexicon(*toxicity.training_texts(docs, load(spark, root, "labels")))
    return toxicity.without_toxic(docs, lexicon)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (80 % of five-word shingles).

    Rows that repeat both id and text count as copies, too.  Rows without an id stay.
    """
    groups = jaccard.similar_groups(docs, text_ids=True)
    copies = broadcast_if_small(groups.where("doc_id != component_id").select("doc_id", "text_id").distinct())
    # an id may stand on different texts, of which only one is a copy
    same = (docs["doc_id"] == copies["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(copies["text_id"])
    return docs.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` words or more that a document with a smaller id has, too."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # they travel as one column under plain names, so that none can clash with those of the result
    nested = docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"].alias(f"c{k}") for k, c in enumerate(others)] or [F.lit(0)]).alias("others"))
    cleaned = substrings.remove_repeated(nested, PASSAGE_WORDS, keep_spacing=True, carry=("others",))
    made = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept")}
    made |= {c: F.col(f"others.c{k}") for k, c in enumerate(others)}
    return cleaned.select(*[made[f.name].cast(f.dataType).alias(f.name) for f in docs.schema.fields])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop and repeat documents so that the sources' words meet their target weights."""
    copies = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = docs.select(F.struct("*").alias("document")).join(copies, F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, pieces.load_model(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the dataset folder ``root``."""
    docs, folder = load(spark, root, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
