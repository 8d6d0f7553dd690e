"""Benchmark passages in texts, against a word-by-word reading. All texts are made up for the tests."""

import random
import re

import pytest

from siteprofile.llm.contamination import cut_benchmark, drop_contaminated, find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choices(["river", "Über", "stone", "a1", "moss", "lantern", "ÉTÉ", "x"], k=n))
    items = [(1, prose(30)), (2, prose(12)), (3, "Zebra crossing!"), (4, None), (5, "?!"), (1, prose(15)), (None, prose(14))]
    texts = [prose(50), f"{prose(9)}. {items[0][1].upper().replace('ÜBER', 'Über')}; {prose(9)}", "One zebra, crossing.", "zebra", None, "", "  ", prose(2000) + items[1][1], items[6][1]]
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*docs, docs[2], (None, texts[1], None)], "doc_id long, text string, `a.b` string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("most_windows", [1 << 17, 9])
def test_windows_match_a_word_by_word_reading(tables, most_windows):
    docs, items = tables
    wanted = {}
    for r in items.collect():
        own = words(r["text"])
        for i in range(max(1, len(own) - 9) if own else 0):
            wanted.setdefault(tuple(own[i : i + 10]), set()).add(r["item_id"])
    want = []
    for r in docs.collect():
        own, hit, found = words(r["text"]), set(), set()
        for n in range(1, 11):
            for i in range(len(own) - n + 1):
                if (items_here := wanted.get(tuple(own[i : i + n]))) is not None:
                    hit |= {*range(i, i + n)}
                    found |= items_here
        want.append((r["doc_id"], len(own), sorted(hit), sorted(found - {None})))
    got = []
    for r in find_benchmark(docs, items, most_windows=most_windows).collect():
        runs = zip(r["hits"][::2], r["hits"][1::2])
        got.append((r["row"]["doc_id"], r["n_words"], [i for a, b in runs for i in range(a, b)], sorted(r["items"])))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_texts_are_cut_or_dropped(tables):
    docs, items = tables
    cut = cut_benchmark(docs, items)
    assert cut.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts[2] == "One ." and texts[3] == "zebra" and texts[4] is None and texts[5] == ""
    left = sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect() if r["doc_id"] is not None)
    assert {3, 4, 5, 6} <= {*left} and not {1, 2, 7, 8} & {*left}
    assert 7 in {r["doc_id"] for r in drop_contaminated(docs, items, most_share=0.5).collect()}


def test_empty_tables(tables):
    docs, items = tables
    assert find_benchmark(docs.limit(0), items).count() == 0
    assert all(r["hits"] == [] and r["items"] == [] for r in find_benchmark(docs, items.limit(0)).collect())
