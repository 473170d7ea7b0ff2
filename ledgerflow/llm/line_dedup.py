"""Fuzzy removal of lines that repeat across a corpus.

1. Every line long enough to matter is cut into shingles: the eight characters
   from each character on, so that no part of a line goes unseen. Their hashes
   give each line a MinHash signature of 40 values. Equal lines are one row
   from here on, however often they occur.
2. Ten bands of four values each put similar lines into common buckets. At a
   similarity of 0.8 about five pairs in 1,000 share none, at 0.9 one in 40,000.
3. The lines of a bucket are compared on full sets of shingles, large buckets
   in blocks, and only confirmed links count.
4. Links are joined by union-find, and of each component one line stays: the
   first in the document with the smallest id.

Lines are compared without outer spaces and in lower case. A 64-bit hash of
that form identifies a line. Signatures and comparisons run as array
operations on Arrow batches, all else as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.near_duplicates import confirmed_links, distinct_elements
from ledgerflow.llm.words import char_shingles_of, mix, text_blocks
from ledgerflow.operators.components import connected_components
from ledgerflow.session import materialize

SHINGLE = 8
# Shorter lines hold 12 shingles at most, where one changed character already makes them dissimilar.
MIN_CHARS = 20
PERCENT = 80
VALUES = 40
BAND_VALUES = 4


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, key, line)`` for every line that counts; ``line`` is the form that is compared."""
    text = F.col("text").cast("string")
    return (  # the outer form of explode: the inner one would split every text twice, to look for empty arrays first
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode_outer(F.split(text, "\n")).alias("at", "raw"))
        .filter(F.length(F.trim("raw")) >= MIN_CHARS)
        .select("doc_id", "at", F.lower(F.trim("raw")).alias("line"))
        .select("doc_id", "at", F.xxhash64("line").alias("key"), "line")
    )


def _sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct_elements(*char_shingles_of(lines, SHINGLE))


def signatures(lines: pa.Array) -> np.ndarray:
    """A row of ``VALUES`` numbers for each line, which has a shingle.

    A value is the line's first shingle hash from a fixed random number on, after the greatest hash the smallest:
    the least one under an order of its own. One sort of the hashes serves all values.
    """
    elements, owner = _sets(lines)
    ends = np.searchsorted(owner, np.arange(len(lines) + 1))
    ordered = (owner.astype(np.uint64) << np.uint64(52)) | elements
    row = np.arange(len(lines), dtype=np.uint64)[:, None] << np.uint64(52)
    anchors = mix(np.arange(VALUES, dtype=np.uint64)) >> np.uint64(12)
    at = np.searchsorted(ordered, (row | anchors).reshape(-1)).reshape(len(lines), VALUES)
    return elements[np.where(at < ends[1:, None], at, ends[:-1, None])]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch.column("line")
        for start, stop in text_blocks(lines):
            bands = signatures(lines.slice(start, stop - start)).reshape(stop - start, -1, BAND_VALUES)
            folded = np.zeros(bands.shape[:2], dtype=np.uint64)
            for k in range(BAND_VALUES):
                folded = mix(folded + bands[:, :, k], k + 1)
            offsets = pa.array(np.arange(0, folded.size + 1, folded.shape[1], dtype=np.int32))
            rows = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name) for name in ("doc_id", "at", "key")), pa.ListArray.from_arrays(offsets, pa.array(folded.reshape(-1).view(np.int64)))],
                names=["doc_id", "at", "key", "bands"],
            )


def _occurrences(places: DataFrame) -> DataFrame:
    """A row for each distinct line: ``key``, the smallest ``doc_id`` and whether it is found ``again``."""
    return (
        places.select("doc_id", "key", F.xxhash64("doc_id", "at").alias("place"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), (F.min("place") != F.max("place")).alias("again"))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, dropped)``: for each document that loses lines their places, counted from 0."""
    lines = _lines(docs)
    signed = materialize(lines.mapInArrow(_signed, "doc_id long, at int, key long, bands array<long>"), "line-signatures")
    places = signed.select("doc_id", "at", "key")
    # Equal lines have equal bands, so any occurrence may speak for all.
    bands = signed.select(F.col("key").alias("doc_id"), "bands").dropDuplicates(["doc_id"])
    texts = lines.select(F.col("key").alias("doc_id"), F.col("line").alias("text")).dropDuplicates(["doc_id"])
    groups = connected_components(confirmed_links(texts, bands, _sets, PERCENT)).withColumnRenamed("node", "key")
    # Only lines that occur again, in this form or a similar one, can be dropped.
    repeated = (
        _occurrences(places)
        .join(groups, "key", "left")
        .filter("again OR component IS NOT NULL")
        .select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    )
    first = repeated.groupBy("component").agg(F.min("doc_id").alias("first_doc"))
    repeated = materialize(repeated.drop("doc_id").join(first, "component"), "repeated-lines")
    found = places.join(repeated, "key")
    found = materialize(found.select("doc_id", "at", "component", "first_doc"), "repeats")
    stays = found.filter("doc_id = first_doc").groupBy("component").agg(F.min("at").alias("first_at"))
    return (
        found.join(stays, "component", "left")
        .filter("NOT (doc_id <=> first_doc AND at <=> first_at)")
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with repeated lines taken out of ``text``, and the number taken in ``n_dropped_lines``.

    Of equal or similar lines the first one of the document with the smallest
    id stays. Lines under ``MIN_CHARS`` characters always stay. A null text
    stays null; a text that loses no line is returned as it was. Rows with a
    null id keep all their lines. Rows that share an id and a place are treated alike.
    """
    drops = repeated_lines(docs.filter("doc_id IS NOT NULL")).withColumnRenamed("doc_id", "_dropped_from")
    kept = F.array_join(
        F.filter(F.split(F.col("text").cast("string"), "\n"), lambda line, at: ~F.array_contains("_dropped", at)), "\n"
    )
    rows = docs.drop("n_dropped_lines").join(
        drops.withColumnRenamed("dropped", "_dropped"), F.col("doc_id").cast("long") == F.col("_dropped_from"), "left"
    )
    return rows.withColumns(
        {
            "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept),
            "n_dropped_lines": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        }
    ).drop("_dropped", "_dropped_from")
