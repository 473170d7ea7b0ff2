"""SimHash fingerprints of documents and the search for those within a Hamming radius.

A text's terms are its pairs of neighbouring words. Each term's 128-bit hash
votes on every bit, for or against, as often as the term occurs; the majority
makes the fingerprint. Texts with similar terms agree in most bits.

The search cuts fingerprints into ``radius // 2 + 1`` blocks. Two fingerprints
that differ in at most ``radius`` bits differ in at most one bit of some block,
so a table for each block, in which every query looks up its own bits and those
with one bit changed, brings every such pair together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix, shingles_of, text_blocks, words_of

BITS = 128
# Measured on 1,000 web texts: of copies with one word changed all from 50 words on are within 17 bits, with three words
# changed 73 % of 50 to 100 words, 96 % of 100 to 200 and all longer ones. Unrelated texts are more than 30 bits apart.
RADIUS = 17


def _votes(hashes: np.ndarray, begins: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How many of each text's hashes have each bit set.

    Hashes are added 64 at a time as binary numbers that lie across words: one
    bitwise operation adds 64 columns, which is far cheaper than unpacking every hash.
    """
    groups = (count + 63) // 64
    first = np.cumsum(groups) - groups
    slots = np.zeros((int(groups.sum()) * 64, 2), dtype=np.uint64)
    slots[np.arange(len(hashes)) + np.repeat(first * 64 - begins, count)] = hashes
    digits = [slots.reshape(-1, 64, 2)]
    while digits[0].shape[1] > 1:
        carry, added = np.uint64(0), []
        for digit in digits:
            a, b = digit[:, 0::2], digit[:, 1::2]
            odd = a ^ b
            added.append(odd ^ carry)
            carry = (a & b) | (odd & carry)
        digits = [*added, carry]
    sums = np.zeros((len(slots) // 64, BITS), dtype=np.int32)
    for place, digit in enumerate(digits):
        sums += np.unpackbits(np.ascontiguousarray(digit[:, 0]).view(np.uint8), axis=1).astype(np.int32) << place
    return np.add.reduceat(sums, first, axis=0)


def simhash(texts: pa.Array) -> np.ndarray:
    """A row of two 64-bit numbers for each text of an Arrow string array without nulls.

    A single word is a term of its own; a text without words has no bit set.
    """
    made = np.zeros((len(texts), 2), dtype=np.uint64)
    for start, stop in text_blocks(texts):
        words = words_of(texts.slice(start, stop - start), lower=True)
        terms, first = shingles_of(words, 2, short_whole=True)
        order = np.argsort(first, kind="stable")
        terms, owner = terms[order], words.text_of[first[order]]
        if not len(terms):
            continue
        begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        count = np.diff(np.append(begins, len(terms)))
        votes = _votes(np.stack([mix(terms, 21), mix(terms, 22)], axis=1), begins, count)
        made[start + owner[begins]] = np.packbits(2 * votes > count[:, None], axis=1).view(np.uint64)
    return made


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits of fingerprints, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def as_text(made: np.ndarray) -> pa.Array:
    """Fingerprints as 32 hexadecimal digits."""
    return pa.array([row.tobytes().hex() for row in made], pa.string())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text, ...)``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = as_text(simhash(batch.column("text").fill_null("")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), made], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint string")


def _half(part: Column | str, half: int) -> Column:
    """64 of the fingerprint's bits as a number; ``conv`` reads them as unsigned."""
    digits = F.substring(part, 1 + 16 * half, 16)
    high, low = (F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9))
    return F.shiftleft(high, 32).bitwiseOR(low)


def _halves(bits: int) -> tuple[int, int]:
    """A 128-bit number as two signed 64-bit ones."""
    return tuple(x - 2**64 if x >= 2**63 else x for x in (bits >> 64, bits % 2**64))


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows ``(query, found, distance)``: for each distinct ``fingerprint`` of ``queries`` all distinct ones of ``corpus``
    that differ in at most ``radius`` bits, itself included.

    Equal fingerprints count once, however many documents share them. A pair
    that meets in several tables is returned by the first of them only.
    """
    n_blocks = radius // 2 + 1
    cuts = [round(at * BITS / n_blocks) for at in range(n_blocks + 1)]
    masks = [_halves(2**b - 2**a) for a, b in zip(cuts, cuts[1:])]

    def placed(df: DataFrame, changes: bool) -> DataFrame:
        """A row for each table and each key that is stored or looked up there."""
        keys = [
            F.struct(*(F.lit(x).cast("long").alias(name) for name, x in zip(("table", "high_mask", "low_mask", "high_change", "low_change"), row)))
            for table, mask in enumerate(masks)
            for row in [(table, *mask, 0, 0), *((table, *mask, *_halves(1 << bit)) for bit in range(cuts[table], cuts[table + 1]) if changes)]
        ]
        distinct = df.select("fingerprint").filter("fingerprint IS NOT NULL").distinct()
        parts = distinct.select(_half("fingerprint", 0).alias("high"), _half("fingerprint", 1).alias("low"), F.explode(F.array(*keys)).alias("k"))
        own = (F.col(half).bitwiseAND(F.col(f"k.{half}_mask")).bitwiseXOR(F.col(f"k.{half}_change")) for half in ("high", "low"))
        return parts.select("high", "low", F.col("k.table").cast("int").alias("table"), F.xxhash64("k.table", *own).alias("key"))

    a, b = placed(queries, True).alias("a"), placed(corpus, False).alias("b")
    high, low = (F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}")) for half in ("high", "low"))
    differ = F.bit_count(high) + F.bit_count(low)
    in_block = (F.bit_count(high.bitwiseAND(F.lit(x))) + F.bit_count(low.bitwiseAND(F.lit(y))) for x, y in masks)
    first = F.coalesce(*(F.when(n <= 1, F.lit(table)) for table, n in enumerate(in_block)))
    text = lambda side: F.lower(F.concat(*(F.lpad(F.hex(f"{side}.{half}"), 16, "0") for half in ("high", "low"))))
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.table") == F.col("b.table"))
    # A merge join at every size: Spark judges a side by its fingerprints, not by the many keys of each, and would broadcast it.
    return a.join(b.hint("merge"), met & (differ <= radius) & (F.col("a.table") == first)).select(
        text("a").alias("query"), text("b").alias("found"), differ.alias("distance")
    )
