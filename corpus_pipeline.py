"""From raw documents to packed training sequences, in five stages.

Each stage takes all that its predecessor kept and returns the columns of the
documents, the last one the packed pieces with their token ids. Between stages the
documents are written to the cluster's shared folder and read again, so a lost
executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm import mixing, packing, quality, shared_lines, simhash
from eventyard.llm.stages import labelled_sample, prepare_text, stored
from eventyard.llm.tables import TRAINING_ROWS, vocabulary_path
from eventyard.session import load_table


def _bundled(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``source``, with all columns but the text once more in ``own``.

    Operators add columns of their own, which a document's columns may be called like too."""
    named = [c for c in ("doc_id", "text", "source") if c in docs.columns]
    return docs.select(*named, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own"))


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text of ``result``; ``n_chars``, where there is one, is its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result.select(*((new[c] if c in new else F.col("own")[c]).alias(c) for c in docs.columns))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely good than bad. Null and empty texts are scored like
    others, equal rows alike; without labels every document stays."""
    prepare_text(spark)
    labels = load_table(spark, sf_dir, "labels")
    model = quality.fit(labelled_sample(docs.select("doc_id", "text"), labels, "quality", TRAINING_ROWS))
    return _restored(quality.judge(_bundled(docs), model, threshold=0.5).where("predicted = 1"), docs)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds. Every document
    stays; one that repeats earlier ones in full is left with an empty text."""
    prepare_text(spark)
    return _restored(shared_lines.delete_shared_blocks(_bundled(docs)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints (4-word shingles) connect within 4 bits, keep the
    one with the smallest id."""
    prepare_text(spark)
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = stored(simhash.with_fingerprint(named, shingle_words=4).drop("text"), "prints")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash")))
    kept = simhash.near_duplicate_groups(prints, max_bits=4).groupBy("group").agg(first.alias("kept")).select(
        F.col("kept.doc_id").alias("__id"), F.col("kept.text_hash").alias("__hash"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    # Rows that repeat in full share id and text, so one of them is taken here.
    return docs.join(kept, same).dropDuplicates(["__id", "__hash"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target: weights 1, 2, 3 in turn, three repeats at most."""
    prepare_text(spark)
    sized = _bundled(docs).withColumns({"size": mixing.n_words(), "draw": F.xxhash64("doc_id", "text")})
    return _restored(mixing.repeat_taken(mixing.mix_documents(sized, max_epochs=3)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4,096 tokens, alike next to alike."""
    prepare_text(spark)
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = load_table(prepare_text(spark), sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
