"""Operators on documents against brute-force versions. All texts are made up for the tests."""
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventyard.llm import histogram_rules, languages, mixing, packing, quality, shared_lines, simhash, toxicity

ODD = [None, "", " \n\t", "one", "A\x0bb\xa0c", "x " * 30_000, "don't <b>STOP</b> ΟΔΟΣ ß 日本語 12.5", "same text", "same text"]


def prose(rng, n, words=("alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan", "yew")):
    return " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(n))


# --- packing -------------------------------------------------------------------

@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packed_pieces_restore_every_document(documents, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = random.Random(1)
    texts = ODD + [prose(rng, rng.randrange(1, 900)) for _ in range(60)]
    rows = packing.pack(documents(texts), vocabulary, sequence_tokens=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        own.sort()
        total = sum(length for _, length in own)
        assert [offset for offset, _ in own] == [0, *np.cumsum([length for _, length in own])[:-1]]
        assert total <= 512 and total & (total - 1) == 0


# --- SimHash -------------------------------------------------------------------

def test_fingerprint_follows_its_definition():
    for text in ["", "One two", "a B c d e", "a b c d " * 5, "é È x y z"]:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 4) % (1 << 64) == want


def test_groups_equal_brute_force(text_spark):
    rng = random.Random(5)
    prints = [0, 0, (1 << 64) - 1]
    for _ in range(40):  # chains whose members differ by up to six bits from the last
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            prints.append(at)
            for bit in rng.sample(range(64), rng.randrange(7)):
                at ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    table = text_spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table, max_bits=4).collect()}
    assert got == dict(enumerate(root))


def test_crowded_cells_are_divided_without_losing_links(monkeypatch):
    rng = np.random.default_rng(2)
    own = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    spare = np.full(len(own), 1)
    whole = simhash._meet(own, spare, 12, {}, 2)
    monkeypatch.setattr(simhash, "_AT_ONCE", 50)
    parts = np.concatenate(simhash._meet(own, spare, 12, {}, 2))

    def groups(pairs):
        root = {int(p): int(p) for p in own}
        for a, b in pairs:
            old, new = root[int(a)], root[int(b)]
            root = {k: new if v == old else v for k, v in root.items()}
        return {frozenset(k for k in root if root[k] == r) for r in set(root.values())}
    assert groups(np.concatenate(whole)) == groups(parts)


def test_crowded_cell_with_common_leading_bits():
    rng = np.random.default_rng(5)
    near = (0xABCF << 48) + rng.choice(1 << 20, 3200, replace=False).astype(np.uint64)
    own = np.sort(near.astype(np.uint64))
    found = np.concatenate(simhash._meet(own, np.full(len(own), 2), 52, {}, 4))
    root = {int(v): int(v) for v in own}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in found.tolist():
        root[max(top(a), top(b))] = min(top(a), top(b))
    got = np.array([top(int(v)) for v in own], np.uint64)
    for k, v in enumerate(own):
        assert (got[np.bitwise_count(own ^ v) <= 4] == got[k]).all()


# --- shared lines --------------------------------------------------------------

def test_shared_blocks_go_from_the_later_document(documents):
    rng = random.Random(3)
    passage = "\n".join(prose(rng, 20) for _ in range(3))
    short = prose(rng, 20)
    own = [prose(rng, 30) for _ in range(6)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}", f"{short}\n{own[3]}", f"{own[4]}\n{short}\n", passage, passage, None, "", f"{own[5]}\r\n{passage}\nend"]
    rows = {r.doc_id: r for r in shared_lines.delete_shared_blocks(documents(texts), min_words=50).collect()}
    assert rows[0].text == texts[0] and rows[1].text == own[2]
    assert rows[2].text == texts[2] and rows[3].text == texts[3]
    assert rows[4].text == rows[5].text == "" and rows[6].text is None and rows[7].text == ""
    assert rows[8].text == f"{own[5]}\r\nend" and rows[8].partners == [0]
    assert rows[1].deleted_words == 60 and rows[1].deleted_lines == 3 and rows[0].partners == []


def test_shared_passage_inside_paragraphs(documents):
    passage = " ".join(f"w{i}" + "." * (i % 9 == 8) for i in range(40)) + ".\n" + " ".join(f"v{i}" for i in range(20)) + "."
    texts = [f"One starts. {passage} One ends.", f"Two starts here. {passage} Two goes on.\nTwo ends.", f"{passage}\nThree"]
    rows = shared_lines.delete_shared_blocks(documents(texts), min_words=50).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "Two starts here.\nTwo goes on.\nTwo ends.", "Three"]
    assert [r.deleted_words for r in rows] == [0, 60, 60]


@pytest.mark.parametrize("text", ["", "a", "a. b\nc", "a.  b? \n\n! c. ", "é. ß\r\n. "])
def test_deleting_no_lines_keeps_the_text(text):
    assert shared_lines.without_lines(text.encode(), []) == (text.encode(), 0, 0)


def test_repeated_rows_are_one_document(text_spark):
    text = prose(random.Random(4), 80)
    table = text_spark.createDataFrame([(1, text, "a"), (1, text, "b"), (None, text, "c")], "doc_id long, text string, partners string")
    assert sorted((str(r.doc_id), len(r.text) > 0) for r in shared_lines.delete_shared_blocks(table).collect()) == [
        ("1", True), ("1", True), ("None", False)]


def test_repeated_and_moved_passages_go_too(documents):
    rng = random.Random(13)
    one, two = ("\n".join(" ".join(f"{rng.randrange(10**6)}" for _ in range(n)) for n in (30, 30, 10)) for _ in range(2))
    texts = [f"a\n{one}\nb\n{one}\nc\n{two}\nd", f"e\n{two}\nf\n{one}\ng\n{one}\nh"]
    rows = shared_lines.delete_shared_blocks(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "e\nf\ng\nh"]


def test_patience_alignment_is_a_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        matches = shared_lines.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in matches)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in itertools.pairwise(matches))
    assert shared_lines.patience_matches([1, 2, 3, 2, 4], [2, 3, 2]) == [(1, 0), (2, 1), (3, 2)]


# --- mixing --------------------------------------------------------------------

def test_mix_meets_capped_targets(text_spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "d", None]), rng.randrange(200)) for i in range(900)] + [(900, "e", 5), (901, "z", 0)]
    sized = text_spark.createDataFrame(rows, "draw long, source string, size long")
    got = mixing.mix_documents(sized, max_epochs=3).collect()
    again = mixing.mix_documents(sized, max_epochs=3).collect()
    assert len(got) == len(rows) and sorted(got, key=lambda r: r.draw) == sorted(again, key=lambda r: r.draw)
    size, taken = Counter(), Counter()
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    target, full = {}, set()
    while True:  # water-filling step by step
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        share = {s: left * weight[s] / sum(weight[t] for t in names if t not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > 3 * size[s]}
        if not over:
            target = share | {s: 3 * size[s] for s in full}
            break
        full |= over
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert all(r.target == pytest.approx(target[r.source]) for r in got)


def test_repetitions_hold_the_words_taken(documents):
    table = documents([" a  b\nc", "d e", "f", ""]).withColumns({"size": F.expr("array(3L, 2L, 1L, 0L)[doc_id]"), "taken": F.expr("array(8L, 2L, 0L, 0L)[doc_id]")})
    assert sorted(r.text for r in mixing.repeat_taken(table).collect()) == ["", " a  b", " a  b\nc", " a  b\nc", "d e"]


# --- histograms ----------------------------------------------------------------

def test_base_counts_equal_brute_force(documents):
    rng = random.Random(9)
    texts = ODD + ["a b c a b c a", "# $ a|b\n\n x \nx\n x ", "a a a a"] + [" ".join(rng.choice("abcd") for _ in range(rng.randrange(60))) for _ in range(80)]
    got = {r.doc_id: r for r in histogram_rules.judge(documents(texts, lang=["en"] * len(texts))).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_texts_without_a_large_language_meet_the_nearest_reference(documents):
    rng = random.Random(12)

    def text(common):  # made up: a third of the words are common ones of a language
        return " ".join(rng.choice(common.split()) if rng.random() < 0.33 else "".join(rng.choices("abcdefghij", k=6)) for _ in range(400))

    english, german, french, _ = histogram_rules.COMMON_WORDS
    rows = [(english, "en")] * 60 + [(german, "de")] * 35 + [(french, "fr")] * 6 + [(english, None), (german, None), (french, None)]
    texts = [text(common) for common, _ in rows] + [text("zzz yyy")]
    judged = histogram_rules.judge(documents(texts, lang=[lang for _, lang in rows] + [None])).collect()
    assert {r.doc_id for r in judged if not r.kept} == {len(rows)}


# --- models --------------------------------------------------------------------

def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(0)
    v, x = rng.normal(size=(6, quality.RANK)), rng.normal(size=6)
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    model = quality.FactorisationMachine(0.0, v, v, x, x, ())
    sums = np.concatenate([[[0.0]], (v * x[:, None]).sum(0)[None]], 1)
    assert model.combine(sums, ((v * x[:, None]) ** 2).sum()[None])[0] == pytest.approx(pairs)


def test_quality_of_held_out_texts(documents):
    rng = random.Random(10)
    texts = [prose(rng, 60) if i % 3 else " ".join(w + "###" for w in prose(rng, 60).split()) for i in range(300)]
    table = documents(texts).withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))
    model = quality.fit(table.where("doc_id < 200"))
    held = quality.judge(table.where("doc_id >= 200"), model, 0.5).collect()
    assert sum(r.predicted == r.quality for r in held) >= 98
    odd = quality.score(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_language_of_mixed_texts(documents):
    english, german = "the house and that with this from".split(), "das haus und nicht mit dieser für".split()
    rng = random.Random(11)
    texts = [" ".join(rng.choice(english if i % 2 else german) for _ in range(40)) for i in range(40)]
    model = languages.fit(documents(texts, lang=["en" if i % 2 else "de" for i in range(40)]))
    mixed = " ".join(english * 3 + german * 2)
    got = languages.predict(documents([*texts[:6], mixed, None, "", "123 !"], lang=["x"] * 10), model).collect()
    assert [r.lang_pred for r in got] == ["de", "en"] * 3 + ["en", "und", "und", "und"]
    assert got[6].score == pytest.approx(0.6, abs=0.1) and got[7].score == 0
    spans = languages.spans(documents([None, mixed]), model).collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.lang) for r in spans] == [(1, 0, 21, "en"), (1, 21, 14, "de")]


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 6, 1])
    scores = rng.normal(size=(11, 3))
    path, start = languages.best_paths(scores.copy(), lengths, 1.0), 0
    value = lambda own, p: sum(own[i, s] for i, s in enumerate(p)) - sum(a != b for a, b in itertools.pairwise(p))
    for n in lengths:
        own = scores[start:start + n]
        best = max((value(own, p) for p in itertools.product(range(3), repeat=int(n))), default=0)
        assert value(own, path[start:start + n]) == pytest.approx(best)
        start += n


def test_severity_rises_with_insults(documents):
    rng = random.Random(12)
    insult = lambda n: " ".join(["blockhead"] * n)  # a mild made-up sample of a toxic text
    texts = [prose(rng, 40) + (" " + insult(1 + i % 9) if i % 4 == 0 else "") for i in range(240)]
    table = documents(texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.fit(table.where("doc_id < 160"))
    assert (np.diff(model.thresholds) > 0).all()
    held = toxicity.severity(table.where("doc_id >= 160").withColumnRenamed("toxic", "label"), model).collect()
    assert all(r.toxic == bool(r.label) for r in held)
    one, many, none = toxicity.severity(documents([insult(1), insult(9), None]), model).collect()
    assert none.severity < one.severity < many.severity


def test_empty_tables_give_empty_results(documents, vocabulary):
    none = documents(["x"], lang=["en"], source=["a"]).where("false")
    prints = simhash.with_fingerprint(none, 4)
    assert simhash.near_duplicate_groups(prints, 4).count() == 0
    assert shared_lines.delete_shared_blocks(none).count() == 0
    assert packing.pack(none, vocabulary).count() == 0
    assert histogram_rules.judge(none.select("doc_id", "text", "lang")).count() == 0
    assert mixing.mix_documents(none.select("source", F.lit(1).cast("long").alias("size"), F.lit(1).cast("long").alias("draw")), 3).count() == 0
    assert quality.judge(none, quality.fit(none.withColumn("quality", F.lit(1))), 0.5).count() == 0


def test_checksums_are_unsigned(text_spark):
    ids = np.array([1, 2, 49406], "<u4").tobytes()
    assert text_spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
