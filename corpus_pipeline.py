"""A corpus from raw documents to token ids, in stages that each read what the one before has written.

Every stage takes the session, the documents that are left and the folder of
input tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import line_dedup, mixing, near_duplicates, quality_rules, queries
from ledgerflow.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that a quality rule rejects."""
    return quality_rules.judge(docs, statistics=False).filter("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that repeat across documents, and documents that had no others."""
    left = line_dedup.drop_repeated_lines(docs).filter("n_dropped_lines = 0 OR trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources wants it."""
    copies = mixing.mix(docs).filter("copies > 0").select("doc_id", "copies").distinct()
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding, as digests."""
    return queries.token_digests(docs, queries.rank_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; each stage's result is written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
