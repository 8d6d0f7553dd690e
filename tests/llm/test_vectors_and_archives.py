"""Vector searches and page archives against brute force, on rows made up for the tests."""

import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteprofile.llm import blocks, hard_negatives, neighbours, topk, warc


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 4], 0) for i in range(400)]
    odd = [(500, None, 0), (501, [], 0), (502, [None] * 8, 0), (503, [float("nan")] * 8, 0), (600, [0.0] * 8, 0), (None, [1.0] * 8, 0), rows[7]]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, score int")


def brute(vectors, score, zero):
    rows = [(r["vec_id"], np.array(r["embedding"])) for r in vectors.collect() if r["vec_id"] is not None and r["embedding"] and None not in r["embedding"]]
    rows = {i: v for i, v in rows if np.isfinite(v).all() and (zero or v.any())}.items()
    return {q: [o for _, o in sorted((score(v, w), o) for o, w in rows if o != q)[:10]] for q, v in rows if q % 100 == 0}


def found(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_top_products_match_brute_force(vectors):
    whole = lambda v: np.floor(1024 * v)
    assert found(topk.top_inner_products(vectors, F.col("vec_id") % 100 == 0)) == brute(vectors, lambda a, b: -(whole(a) @ whole(b)), zero=True)


def test_neighbours_are_nearly_all_found(vectors):
    want = brute(vectors, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), zero=False)
    got = found(neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0))
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / len(want[q]) for q in want]) >= 0.9


def test_repeated_rows_count_once(vectors):
    twice = vectors.union(vectors.where("vec_id in (100, 149, 7)"))
    for search in (topk.top_inner_products, neighbours.nearest_neighbours):
        got = found(search(twice, F.col("vec_id") % 100 == 0))
        assert got == found(search(vectors, F.col("vec_id") % 100 == 0)) and all(len(set(v)) == 10 for v in got.values())


def test_no_vectors(vectors):
    for search in (topk.top_inner_products, neighbours.nearest_neighbours):
        assert search(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("fewest", [2048, 40])
def test_hard_negatives_match_brute_force(spark, vectors, monkeypatch, fewest):
    monkeypatch.setattr(blocks, "FEWEST", fewest)  # several blocks in the second case
    labelled = vectors.withColumn("label", F.when(F.col("vec_id") % 11 > 0, F.col("vec_id") % 3)).union(vectors.where("vec_id = 50").withColumn("label", F.lit(2)))
    rows = {r["vec_id"]: (np.floor(256 * np.array(r["embedding"])).astype(int), r["label"]) for r in labelled.where("vec_id < 500 or vec_id = 600").collect() if r["label"] is not None}
    want = []
    for anchor in (i for i in rows if i % 50 == 0):
        vector, label = rows[anchor]
        ranked = sorted((-int(v @ vector), i, own == label) for i, (v, own) in rows.items() if i != anchor)
        for p, positive in [(-s, i) for s, i, same in ranked if same][:5]:
            below = [(i, -s) for s, i, same in ranked if not same and 50 * p <= -100 * s <= 95 * p][:3]
            want += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(below, 1)]
    assert sorted(map(tuple, hard_negatives.mine_negatives(labelled, F.col("vec_id") % 50 == 0).collect())) == sorted(want) and want
    assert hard_negatives.mine_negatives(labelled.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_cells_are_visited_by_falling_bounds():
    rng = np.random.default_rng(4)
    points = rng.standard_normal((5000, 10))
    index, q = hard_negatives.CellIndex(points), rng.standard_normal(10)
    seen = []
    for rows, bound in index.visit(q):
        seen += rows.tolist()
        rest = np.setdiff1d(np.arange(5000), seen)
        assert not len(rest) or (points[rest] @ q).max() <= bound
    assert sorted(seen) == list(range(5000))


def test_archives_read_back(spark):
    html = ["<p>one</p>", "<p>one</p>", None, "", "é" * 5000, "\x1f\u008b\x08" * 50, "<p>two</p>", "<p>one</p>"]
    rows = [(i, f"http://x.example/{i}?q=a b\n" if i % 2 else None, h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, (None, None, "<p>two</p>", "x")], "page_id long, url string, html string, digest string")
    got = warc.read_archives(spark, warc.write_archives(pages), range_bytes=100).collect()
    assert len(got) == len(rows) + 1
    by_id = {r["page_id"]: r for r in got}
    assert [by_id[i]["refers_to"] for i in (0, 1, 7, 2, 3, None, 6)] == [7, 7, None, 3, None, 6, None]
    for i, url, payload, _ in rows:
        data = (payload or "").encode()
        assert (by_id[i]["url"], by_id[i]["payload_bytes"], by_id[i]["payload_digest"]) == (url, len(data), warc.payload_digest(data))
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0))).count() == 0


def test_records_belong_to_the_range_they_start_in():
    noise = np.random.default_rng(0).integers(0, 256, 3000).astype(np.uint8).tobytes() + warc.MAGIC * 30
    records = [warc.warc_record(i, None, noise[i:], "D", None) for i in range(5)]
    archive = b"".join(records)
    for size in (7, 1000, len(archive)):
        got = [r for lo in range(0, len(archive), size) for r in warc.members(io.BytesIO(archive), lo, lo + size)]
        assert len(got) == 5 and all(noise[i:] in r for i, r in enumerate(got))
