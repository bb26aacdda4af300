"""The sketch search against scoring every document by the formula."""

import math
import random
import re

from eventyard.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_formula(documents, items, k):
    own = [(i, terms(t)) for i, t in documents]
    n, length = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    df = {}
    for _, found in own:
        for term in set(found):
            df[term] = df.get(term, 0) + 1
    out = []
    for item, text in items:
        scored = []
        for doc_id, found in own:
            m = 25 + 75 * len(found) * n // length
            score = 0
            for term in terms(text):
                tf = found.count(term)
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df.get(term, 0) + 1)))
                score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranks_equal_the_formula(text_spark, documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "éa", "ÉA", "x1", "日本"]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(400)]
    made += [made[3]] * 30 + ["", None, "!!! ---", "w1 " * 400, "w7,W7;w7\x00w8", made[5] * 50]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(20)]
    items += [(100, made[3]), (101, ""), (102, None), (103, "w1 w1 w1"), (104, "unheard"), (105, "w7-w8")]
    index = ranked_search.build_index(documents(made)).repartition(3)
    found = ranked_search.search(index, text_spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == sorted(by_formula(list(enumerate(made)), items, 10))


def test_items_in_several_blocks_and_repeated_rows(text_spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 2)
    index = ranked_search.build_index(documents(["apple pie", "apple", "plum pie"]))
    items = text_spark.createDataFrame([(1, "apple"), (1, "apple"), (2, "plum"), (3, "pie"), (4, "fig")], "item_id long, text string")
    got = {(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(index, items, k=2).collect()}
    assert got == {(1, 1, 1), (1, 2, 0), (2, 1, 2), (3, 1, 0), (3, 2, 2)}


def test_nothing_to_search(text_spark, documents):
    items = text_spark.createDataFrame([(1, "apple")], "item_id long, text string")
    for texts in ([], ["", None]):
        found = ranked_search.search(ranked_search.build_index(documents(texts)), items, k=3)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(["apple"])), items.where("false"), k=3).count() == 0
