"""Spelling variants against comparing all pairs of words."""

import random

from eventyard.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_pairs(counts, times):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form is not None and counts[form] < times * n:
            form = None
        out[word] = (form, n, len(near), counts.get(form))
    def root(word):
        return word if out[word][0] is None else root(out[word][0])
    return sorted((w, f or "", root(w), n, near, fn or 0) for w, (f, n, near, fn) in out.items())


def test_acceptor_shares_endings():
    states = spelling.acceptor(sorted(["tap", "taps", "top", "tops"]))
    assert len(states) == 5  # t, a or o, p, s and the end
    assert spelling.one_edit_pairs(["aab", "ab", "abb", "b"]) != []


def test_variants_equal_all_pairs(text_spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(700)} | {"a" * 1200, "a" * 1201, "a" * 600 + "b" + "a" * 599}
    counts = {w: rng.choice([5, 5, 6, 25, 30, 125, 150, 700, 4000]) for w in words}
    table = text_spark.createDataFrame(list(counts.items()), "word string, n long")
    found = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.group_variants(table, 5).collect())
    assert found == by_pairs(counts, 5)


def test_words_of_whole_texts(documents):
    texts = ["Colour colour, COLOUR×x", None, "", "naïve naïveté 日本colour日 col0ur", "Éclair éclair"]
    got = {r.word: r.n for r in spelling.count_words(documents(texts), min_letters=5, min_times=1).collect()}
    assert got == {"colour": 3, "colour×x": 1, "naïve": 1, "naïveté": 1, "Éclair": 1, "éclair": 1}


def test_no_words(documents):
    found = spelling.group_variants(spelling.count_words(documents(["", None]), 6, 5), 5)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.count() == 0
