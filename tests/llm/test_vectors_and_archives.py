"""Nearest neighbours against an exhaustive search, and archives as a round trip."""

import hashlib

import numpy as np
import pytest

from tablecraft.llm import neighbours, warc


def test_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = centres[np.arange(1500) % 12] + 0.2 * rng.normal(size=(1500, 16))
    vectors[700:720] = vectors[0]  # ties
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 16, ""), (9003, [float("nan")] * 16, ""), (9004, [None] * 16, ""),
           (9005, [1.0], ""), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, score string")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5]
        hits += len(set(best) & {v for _, v, _ in mine})
        assert [k for k, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[v] @ unit[q]) < 1e-12 for _, v, s in mine)
        if q == 0:
            assert [v for _, v, _ in mine] == [700, 701, 702, 703, 704]
    assert hits >= 0.9 * 150


def _nearest_ids(vectors, query, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.round(unit @ unit[query], 12)
    order = np.lexsort((np.arange(len(vectors)), -scores))
    return [int(v) for v in order if v != query][:k]


def _found_ids(spark, vectors, queries):
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {q: [] for q in queries}
    for r in neighbours.nearest(table, table.where(table.vec_id.isin(queries))).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    return found


def test_copies_do_not_hide_other_neighbours(spark):
    vectors = np.random.default_rng(6).normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    found = _found_ids(spark, vectors, list(range(0, 3000, 50)))
    hits = {q: len(set(ids) & set(_nearest_ids(vectors, q))) for q, ids in found.items()}
    assert all(n == 5 for q, n in hits.items() if q % 3 == 0)
    others = [n for q, n in hits.items() if q % 3]
    assert sum(others) >= 0.9 * 5 * len(others)


def test_small_tables_are_searched_whole(spark):
    for n in (2, 3, 6, 7, 9, 12):
        vectors = np.random.default_rng(n).normal(size=(n, 8))
        assert _found_ids(spark, vectors, list(range(n))) == {q: _nearest_ids(vectors, q) for q in range(n)}


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest(none, none).count() == 0


@pytest.mark.parametrize("payloads", [True, False])
def test_archives_give_the_pages_back(spark, tmp_path, payloads):
    tricky = "é\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n" + "x" * 1200
    rows = [(1, "http://a/1", tricky), (5, "http://a/5", tricky), (3, None, tricky), (4, "http://a/4", None),
            (6, "http://a/6", "short"), (7, "http://a/7", "short"), (None, "http://a/n", "y" * 2000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, digest string")
    path = f"{tmp_path}/archive"
    warc.write_captures(pages, path)
    captures = warc.assemble(warc.read_records(spark, path, payloads)).collect()
    found = {c.metadata.get("page-id"): c for c in captures}
    assert len(captures) == len(rows) == len(found)
    for page, url, html in rows:
        c, body = found[None if page is None else str(page)], html or ""
        assert (c.response.digest, c.response.length) == (hashlib.sha1(body.encode()).hexdigest(), len(body.encode()))
        revisit = page in (1, 3)
        assert c.response.type == ("revisit" if revisit else "response")
        assert c.metadata.get("revisited-page-id") == ("5" if revisit else None)
        assert (c.response.refers_to == found["5"].response.record_id) == revisit
        assert c.response.payload == (body if payloads and not revisit else None)
        assert c.request is not None and c.uri == url


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError):
        list(warc.parse_records(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"))
