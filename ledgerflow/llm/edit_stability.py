"""How fingerprints react to an edit: each document against a copy whose last third comes from its neighbour.

The neighbour is the document with the next smaller id; that of the smallest
is the largest. Documents are cut into ranges of ids. Each range also gets the
first document of the next one, so that every neighbour is at hand in one task
and texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.fingerprints import as_text, likeness, simhash

RANGE_ROWS = 5_000
_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other``, or all that it has."""
    part = len(text) // 3
    return text[:len(text) - part] + other[:part]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by range and descending id; a range's last row only serves as a neighbour."""
    held: list[tuple] = []
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            rows = held + list(zip(*(part.column(name).to_pylist() for name in ("doc_id", "text", "borrowed"))))
            held = rows[-1:]
            if len(rows) < 2:
                continue
            texts = [row[1] for row in rows]
            own = [at for at, row in enumerate(rows[:-1]) if not row[2]]
            marks = simhash(pa.array(texts, pa.string()))
            changed = [edited(texts[at], texts[at + 1]) for at in own]
            changed_marks = simhash(pa.array(changed, pa.string()))
            after = marks[[at + 1 for at in own]]
            marks = marks[own]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows[at][0] for at in own], pa.int64()),
                    pa.array([len(texts[at]) for at in own], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed], pa.string()),
                    as_text(marks),
                    as_text(changed_marks),
                    pa.array(likeness(marks, changed_marks)),
                    pa.array(likeness(marks, after)),
                ],
                names=[field.split()[0] for field in _SCHEMA.split(", ")],
            )


def edit_stability(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited copy, and how alike they and the neighbour's are.

    Takes ``docs(doc_id, text, ...)``; a null text counts as empty. A single
    document is its own neighbour. Rows without an id have no place in the
    order and are left out; rows that share an id are neighbours of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.filter("doc_id IS NOT NULL").withColumn("place", -F.col("doc_id").cast("double"))
    ranges = texts.count() // RANGE_ROWS + 1
    cuts = texts.approxQuantile("place", [at / ranges for at in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = [-float("inf"), *sorted({*cuts, 0.5}), float("inf")]
    placed = Bucketizer(splits=cuts, inputCol="place", outputCol="range").transform(texts)
    # One document for each range: the first in descending order, lent to the range before.
    order = Window.orderBy("range")
    firsts = placed.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    lent = firsts.select("doc_id", F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy())).alias("to_range"))
    borrowed = (
        texts.join(F.broadcast(lent), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "text", F.col("to_range").alias("range"), F.lit(True).alias("borrowed"))
    )
    return (
        placed.select("doc_id", "text", "range", F.lit(False).alias("borrowed"))
        .union(borrowed)
        .repartition("range")
        .sortWithinPartitions("range", "borrowed", F.desc("doc_id"), "text")
        .mapInArrow(_compared, _SCHEMA)
    )
