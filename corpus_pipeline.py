"""Cleans a corpus for language-model training, stage by stage.

Every stage takes the documents that the one before kept and returns documents
of the same columns; the last returns the token ids.  Each stage's result is
written as Parquet and read again, so a stage that fails can be run again alone.
Rows with a null doc_id pass every stage unless their own text condemns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm import byte_bpe, decontamination, line_dedup, ngram_join, quality
from cyclebook.llm.common import Scratch, read_table, small_batches


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled documents."""
    model = quality.fit_on_labels(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return docs.filter(quality.score_quality(F.col("text"), model) >= quality.ACCEPT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of every line; documents with nothing else go."""
    small_batches(spark)
    kept = line_dedup.drop_repeated_lines(docs, count_col="_removed")
    return kept.filter("_removed = 0 or trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")) \
        .select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by shared word n-grams, keep the one with the smallest doc_id; of repeated rows, one."""
    small_batches(spark)
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct()
        docs = docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
    copies = ngram_join.link_documents(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    small_batches(spark)
    return byte_bpe.with_token_ids(docs, byte_bpe.load_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the encoded documents."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
