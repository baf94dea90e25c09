"""Exact vector search and temporal URL lists against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crunchtime.llm import url_lists, vector_search


@pytest.mark.parametrize("rows", [vector_search.BLOCK_ROWS, 40])
def test_top_k_equals_a_full_scan(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", rows)
    monkeypatch.setattr(vector_search, "FIRST_DEPTH", 2)
    rng = random.Random(3)
    vectors = [(i, [rng.uniform(-0.2, 0.2) for _ in range(4)]) for i in range(150)]
    vectors += [(200 + i, vectors[0][1]) for i in range(30)]
    odd = [(300, None), (301, [0.1, None, 0.1, 0.1]), (302, [0.1, float("nan"), 0.1, 0.1]), (303, [float("inf")] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").select(
        F.col("vec_id").alias("id"), vector_search.whole_components("embedding").alias("vector")
    )
    whole = {r.id: r.vector for r in table.collect() if r.vector is not None}
    assert len(whole) == 180
    found = {}
    for r in vector_search.top_k(table.where("id % 20 = 0"), table, 7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert found.pop(query) == {k: (i, -s) for k, (s, i) in enumerate(scores[:7], start=1)}
    assert not found
    assert vector_search.top_k(table.limit(0), table).count() == 0


def test_repeated_rows_take_no_place_among_the_nearest(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(1, 31)], "id long, vector array<long>")
    repeated = table.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(25)))).drop("copy")
    found = vector_search.top_k(repeated.where("id = 1"), repeated, 20).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, rank, 31 - rank, 32 - rank) for rank in range(1, 21)]


def test_different_vectors_under_one_id_are_ranked_each(spark):
    rows = [(1, [1, 1]), (2, [5, 0]), (2, [0, 5]), (3, [4, 0]), (4, [3, 0])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_k(table.where("id = 1"), table, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 5), (1, 2, 2, 5), (1, 3, 3, 4)]


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam", "bad.example.com", True, day(5)), ("spam", "bad.example.com", False, day(10)), ("ads", "example.com", True, day(1)),
               ("ads", "good.example.com", False, day(1)), ("ads", None, True, day(1))]
    captures = [(1, "http://www.bad.example.com/x", day(4)), (2, "https://u@BAD.example.com:80/", day(5)), (3, "http://bad.example.com", day(10)),
                (4, "http://good.example.com/", day(20)), (5, "http://notexample.com/", day(20)), (6, None, day(1)), (7, "no url", None), (5, "http://notexample.com/", day(20))]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, domain string, listed boolean, since timestamp"),
    ).collect()
    assert {r.page_id: r.lists for r in found} == {1: ["ads"], 2: ["ads", "spam"], 3: ["ads"], 4: [], 5: [], 6: [], 7: []}
    assert len(found) == 7 and all(r.blocked == bool(r.lists) for r in found)
