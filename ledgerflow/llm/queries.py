"""The corpus operators as queries over a folder of Parquet tables.

Each function takes a Spark session and the folder and returns one row for
each document or page, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    decontamination,
    edit_stability,
    fingerprints,
    html_text,
    line_dedup,
    manifest,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    ranked_search,
    secrets,
    tokens,
)
from ledgerflow.session import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def rank_file() -> str:
    """The local BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat, exactly or nearly, elsewhere in the corpus."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality_rules.judge(_documents(spark, folder).select("doc_id", "text"))
    failed = (F.col("n_words") < quality_rules.MIN_WORDS) | (
        100 * F.col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc_id", *quality_rules.STATISTICS, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept")
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how alike those of an edited copy and of the next document are.

    For every twentieth id, ``n_near`` counts the documents with a fingerprint within the search radius, itself included.
    """
    compared = materialize(edit_stability.edit_stability(_documents(spark, folder)), "fingerprints")
    corpus = compared.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    pairs = fingerprints.within_radius(compared.filter("doc_id % 20 = 0"), corpus)
    near = pairs.join(corpus, F.col("found") == F.col("fingerprint")).groupBy("query").agg(F.sum("n").alias("n_near"))
    asked = (F.col("fingerprint") == F.col("query")) & (F.col("doc_id") % 20 == 0)
    return compared.join(near, asked, "left").drop("query")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _place(kind: Column | str, kinds: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*map(F.lit, kinds)), kind)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in each document."""
    found = personal_data.find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    keyed = lambda s: F.struct(_place(s["kind"], personal_data.KINDS).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    counts = (F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS)
    every = F.array_sort(F.transform(F.concat("base", "added"), keyed))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 1, 2, 3 in turn takes."""
    return mixing.mix(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), size=3, percent=85)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of passwords, keys and tokens in each document."""
    docs = _documents(spark, folder)
    base = ("assign", "access", "hex")
    kinds = (*base, *(rule.kind for rule in secrets.RULES if rule.kind not in base))
    spans = (
        secrets.find_secrets(docs)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", _place("kind", kinds).alias("place"), "end", "kind"))).alias("all"))
    )
    found = docs.select("doc_id").join(spans, "doc_id", "left")
    rows = found.withColumn("all", F.coalesce("all", F.array().cast(found.schema["all"].dataType)))
    own = F.filter("all", lambda s: s["kind"].isin(*base))
    counts = (F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base)
    return rows.select("doc_id", *counts, F.sha2(_listed(own), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page, laid out as a reader sees it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return html_text.extract_text(pages).select("page_id", "url", "text")


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    encoded = tokens.encode(texts, ranks).select("doc_id", "ids")
    return tokens.decode(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and what they decode to, as digests."""
    return token_digests(_documents(spark, folder), rank_file())


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.search(_documents(spark, folder), _benchmark(spark, folder))


def _benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and a digest of these items' ids."""
    found = decontamination.find_contamination(_documents(spark, folder).select("doc_id", "text"), _benchmark(spark, folder))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def audit_manifest(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Checks received documents against the manifest of the original ones.

    ``received`` gives the columns that may have changed since. Each row has its original leaf, the roots, a digest
    of its proof, and the root that its received form leads to.
    """
    leaf = manifest.leaf_hash(MANIFEST_COLUMNS)
    changed = manifest.leaf_hash([received.get(c, F.col(c)) for c in MANIFEST_COLUMNS])
    differs = F.lit(False)
    for name, value in received.items():
        differs |= ~F.col(name).eqNullSafe(value)
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), leaf.alias("leaf"), F.when(differs, changed).alias("changed"))
    made = manifest.manifest(leaves.withColumn("changed", F.coalesce("changed", "leaf")))
    beside = F.transform("steps", lambda step: F.concat(step["left"], step["right"]))
    return made.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )
