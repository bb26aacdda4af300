"""Pivot search against all inner products."""

import numpy as np

from eventyard.llm import pivot_search


def test_results_equal_all_products(text_spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "RING_BYTES", 8 * 12 * 20)
    monkeypatch.setattr(pivot_search, "QUERIES_AT_ONCE", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 60, (9, 12))
    vectors = np.floor(centres[rng.integers(0, 9, 2500)] + rng.normal(0, 6, (2500, 12)))
    vectors[::3] = vectors[0]  # one very common vector
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [rows[9], rows[50], (9001, None), (9002, [float("nan")] * 12), (9003, [None] * 12), (9004, [1.0]), (9005, [float("inf")] * 12)]
    table = text_spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(3)
    found = pivot_search.search(pivot_search.build_index(table, k=4), table.where("vec_id % 25 = 0 OR vec_id > 9000"), k=4)
    want = []
    for q in range(0, 2500, 25):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        want += [(q, rank, int(v), score[v]) for rank, v in enumerate(np.lexsort((np.arange(2500), -score))[:4], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_few_vectors_and_none(text_spark):
    table = text_spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, [-1.0, 3.0])], "vec_id long, vector array<double>")
    found = pivot_search.search(pivot_search.build_index(table, k=5), table.where("vec_id = 0"), k=5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 5.0), (0, 2, 1, 0.0)]
    none = table.where("false")
    assert pivot_search.search(pivot_search.build_index(none, k=5), none, k=5).count() == 0
    assert pivot_search.search(pivot_search.build_index(none, k=5), table, k=5).count() == 0
