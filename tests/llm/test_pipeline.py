"""Stages of the corpus pipeline on small documents with columns of their own."""

import pytest

import corpus_pipeline

OWN = "doc_id long, text string, source string, n_chars long, size long, draw string, target long, source_size long, score string, predicted string, partners long, deleted_words long, taken string"


@pytest.fixture
def folder(text_spark, tmp_path):
    text_spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def rows():
    # Made-up texts; every second one is shouted junk.
    good = [" ".join(f"word{(i * 7 + k) % 90}" for k in range(70)) + "." for i in range(20)]
    texts = [g if i % 2 else "BUY!!! $$$ " * 40 for i, g in enumerate(good)] + [None, "", good[1]]
    return [(i, t, "ab"[i % 2] if i % 5 else None, len(t or ""), i, "d", -i, 7, "s", "p", 5, 6, "t") for i, t in enumerate(texts)]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_own_columns(text_spark, folder, stage):
    docs = text_spark.createDataFrame(rows(), OWN)
    kept = stage(text_spark, docs, folder)
    assert kept.columns == docs.columns
    before = {r["doc_id"]: r for r in docs.collect()}
    found = kept.collect()
    assert found
    for row in found:
        old = before[row["doc_id"]]
        assert all(row[c] == old[c] for c in docs.columns if c not in ("text", "n_chars"))
        assert row["n_chars"] == (len(row["text"]) if row["text"] is not None else row["n_chars"])
    none = stage(text_spark, docs.where("false"), folder)
    assert none.columns == docs.columns and none.count() == 0


def test_junk_goes_and_copies_lose_their_text(text_spark, folder):
    docs = text_spark.createDataFrame(rows(), OWN)
    good = {r["doc_id"] for r in corpus_pipeline.reject_low_quality(text_spark, docs, folder).collect()}
    assert set(range(1, 20, 2)) <= good and not good & set(range(0, 20, 2))
    texts = {r["doc_id"]: r["text"] for r in corpus_pipeline.delete_repeated_passages(text_spark, docs, folder).collect()}
    assert texts[1] and not texts[22]


def test_language_without_examples(text_spark, tmp_path):
    from eventyard.llm import tables

    text_spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = tables.predict_language(text_spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["lang_pred"], r["score"]) for r in found) == [(1, "und", 0.0), (2, "und", 0.0)]


def test_a_repeated_id_is_one_training_row(text_spark):
    from eventyard.llm.stages import labelled_sample

    docs = text_spark.createDataFrame([(1, f"t{i % 9}") for i in range(500)], "doc_id long, text string")
    labels = text_spark.createDataFrame([(1, 1), (1, 0)], "doc_id long, toxic int")
    assert [r["toxic"] for r in labelled_sample(docs, labels, "toxic", 5).collect()] == [0]
