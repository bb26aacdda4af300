"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, works on all rows and whole texts, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm import histogram_rules, languages, mixing, packing, pivot_search, quality, ranked_search, shared_lines, simhash, site_trees, toxicity, vector_graph
from eventyard.llm.stages import held_out, labelled_sample, prepare_text, stored
from eventyard.session import load_table

#: Labelled documents a model is fitted on, at most.
TRAINING_ROWS = 12_000


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_along_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4,096, one row per piece."""
    documents = load_table(prepare_text(spark), data_dir, "documents")
    return packing.pack(documents, vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def delete_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    documents = load_table(prepare_text(spark), data_dir, "documents")
    return shared_lines.delete_shared_blocks(documents.select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document (4-word shingles, 4 bits)."""
    documents = load_table(prepare_text(spark), data_dir, "documents")
    prints = simhash.with_fingerprint(documents.select("doc_id", "text"), shingle_words=4).select("doc_id", "fingerprint")
    grouped = simhash.near_duplicate_groups(stored(prints, "prints"), max_bits=4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, with sources weighing 1, 2, 3 in turn and
    repeating three times at most."""
    documents = load_table(prepare_text(spark), data_dir, "documents")
    sized = stored(documents.select("doc_id", "source", mixing.n_words().alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    return mixing.mix_documents(sized, max_epochs=3).select("doc_id", "size", "source_size", "target", "taken", "source")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from 0.7 on."""
    documents = load_table(prepare_text(spark), data_dir, "documents").select("doc_id", "text")
    model = quality.fit(labelled_sample(documents, load_table(spark, data_dir, "labels"), "quality", TRAINING_ROWS))
    return quality.judge(documents, model, threshold=0.7).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from documents that are not held out."""
    documents = load_table(prepare_text(spark), data_dir, "documents")
    known = documents.where(F.col("lang").isNotNull()).select("doc_id", "lang").distinct()
    sample = labelled_sample(documents.select("doc_id", "text"), known, "lang", TRAINING_ROWS)
    return languages.predict(documents.select("doc_id", "text"), languages.fit(sample)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document on three grades of toxicity."""
    documents = load_table(prepare_text(spark), data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, load_table(spark, data_dir, "labels"), "toxic", TRAINING_ROWS)
    return toxicity.severity(documents, toxicity.fit(sample)).select(
        "doc_id", held_out().alias("held_out"), "severity", "grade", "toxic")


def judge_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every document and whether its histograms fit its language."""
    return histogram_rules.judge(load_table(prepare_text(spark), data_dir, "documents").select("doc_id", "text", "lang"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = load_table(prepare_text(spark), data_dir, "pages").select("page_id", "url", "html")
    return site_trees.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id 20 divides."""
    vectors = load_table(prepare_text(spark), data_dir, "embeddings").where(vector_graph.usable()).select("vec_id", "embedding")
    index = vector_graph.build_index(vectors, k=20)
    return vector_graph.search(index, vectors.where("vec_id % 20 = 0").distinct(), k=20)


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that score highest for every benchmark item."""
    documents = load_table(prepare_text(spark), data_dir, "documents")
    return ranked_search.search(ranked_search.build_index(documents), load_table(spark, data_dir, "benchmark"), k=10)


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products, exactly, of every vector whose id 50 divides, over
    components in whole 256ths."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = load_table(prepare_text(spark), data_dir, "embeddings").where(pivot_search.finite("embedding")).select("vec_id", whole.alias("vector"))
    found = pivot_search.search(pivot_search.build_index(vectors, k=5), vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))
