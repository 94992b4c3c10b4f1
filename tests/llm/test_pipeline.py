"""Every stage of the corpus pipeline on made-up documents with extra columns of all kinds of names."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

EXTRA = ("copies", "taken_id", "copy", "n_words", "n_removed", "kept", "document", "others", "component_id", "text_id", "copy_id",
         "score", "label", "two words")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in EXTRA)


def _row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, None if text is None else len(text), *[f"{c}-{doc_id}" for c in EXTRA])


def _plain(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def made():
    rng = random.Random(11)
    texts = [_plain(rng, rng.randint(60, 120)) for _ in range(40)]
    rows = [_row(k, t, "web" if k % 4 else None) for k, t in enumerate(texts)]
    passage = _plain(rng, 70)
    rows += [_row(100, texts[3]), _row(101, texts[4] + " more"), _row(102, passage + " " + _plain(rng, 60)),
             _row(103, _plain(rng, 60) + " " + passage), _row(104, None), _row(105, ""), _row(5, texts[6] + " again"), rows[7]]
    return rows, texts, passage


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made[0], SCHEMA)


def _unchanged(found, docs):
    """Extra columns stay with their documents."""
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r["two words"] == f"two words-{r.doc_id}" and r.copies == f"copies-{r.doc_id}" and r.kept == f"kept-{r.doc_id}" for r in rows)
    return rows


def test_near_copies_go_and_other_texts_of_their_id_stay(spark, docs, made):
    rows = _unchanged(pipeline.drop_near_copies(spark, docs, ""), docs)
    left = Counter(r.doc_id for r in rows)
    # 100 and 101 are copies of 3 and 4; the second text of id 5 is a copy of 6's, so 6 goes, and both texts of 5 stay
    assert set(range(40)) | {102, 103, 104, 105} == set(left) | {6}
    assert left[7] == 1 and made[1][5] in {r.text for r in rows if r.doc_id == 5}


def test_repeated_passages_are_cut_once(spark, docs, made):
    rows = {(r.doc_id, len(r.text or "")): r for r in _unchanged(pipeline.cut_repeated_passages(spark, docs, ""), docs)}
    texts = {r.doc_id: r.text for r in rows.values()}
    assert made[2] in texts[102] and made[2] not in texts[103] and len(texts[103].split()) == 60
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text)


def test_sources_are_mixed_by_whole_copies(spark, docs):
    rows = _unchanged(pipeline.mix_sources(spark, docs, ""), docs)
    assert rows and max(Counter((r.doc_id, r.text) for r in rows).values()) <= 6  # a row that is given twice counts twice
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}


def test_the_whole_pipeline(spark, scratch, made):
    rng = random.Random(12)
    # made-up insults in made-up texts
    toxic = [_row(200 + k, _plain(rng, 20) + " grobnik wuzzard " + _plain(rng, 20)) for k in range(40)]
    root = os.path.join(scratch, "pipeline")
    spark.createDataFrame(made[0] + toxic, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1, 0) for k in range(40)] + [(200 + k, 1, 1) for k in range(30)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    left = {r.doc_id for r in pipeline.run(spark, root).collect()}
    assert left and not left & set(range(200, 240)) and not left & {100, 101}


def test_stages_without_documents(spark, docs):
    none = docs.where("false")
    for stage in (pipeline.drop_near_copies, pipeline.cut_repeated_passages, pipeline.mix_sources):
        assert stage(spark, none, "").count() == 0
