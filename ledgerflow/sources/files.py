"""Delivered statement files: code page 1250, tab-separated, CRLF, a row of names first.

Spark's ``decode`` does not accept code page 1250 without a legacy setting, so
the bytes are read as ISO-8859-1, which maps every byte to the code point of
the same value, and the upper half is translated to the code page's letters.
The translation table is derived from Python's standard ``cp1250`` codec.
Bytes the code page leaves undefined make the whole file unreadable.

Everything runs as column expressions on the rows of the raw file table: a
file is split into lines and fields inside its own task, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.staging import HEADER_WIDTHS, LINE_WIDTHS


def _code_page_table() -> tuple[str, str, str]:
    """Latin-1 characters, their code page 1250 letters, and the undefined bytes."""
    source, target, undefined = [], [], []
    for b in range(0x80, 0x100):
        try:
            target.append(bytes([b]).decode("cp1250"))
            source.append(chr(b))
        except UnicodeDecodeError:
            undefined.append(chr(b))
    return "".join(source), "".join(target), "".join(undefined)


_SOURCE, _TARGET, _UNDEFINED = _code_page_table()

HEADER_COLUMNS = tuple(HEADER_WIDTHS)
LINE_COLUMNS = tuple(LINE_WIDTHS)


def decode_cp1250(content: Column) -> Column:
    """Decode code page 1250 bytes into text."""
    return F.translate(F.decode(content, "ISO-8859-1"), _SOURCE, _TARGET)


def has_undefined_bytes(content: Column) -> Column:
    """True when the bytes hold a value code page 1250 does not define."""
    pattern = "[" + "".join(f"\\x{{{ord(c):02X}}}" for c in _UNDEFINED) + "]"
    return F.decode(content, "ISO-8859-1").rlike(pattern)


def _data_lines(text: Column) -> Column:
    """The CRLF-terminated lines after the first (the column names)."""
    parts = F.split(text, "\r\n")
    # The element after the last CRLF is not a terminated line.
    return F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))


def decoded_files(raw_files: DataFrame, kind: str) -> DataFrame:
    """``(batch_id, file_name, received_at, lines, problem)`` of every file of ``kind``.

    ``problem`` is ``undecodable`` for a file with an undefined byte, else
    ``short_line`` for one with a line of too few fields, else null.
    """
    n = len(HEADER_COLUMNS if kind == "headers" else LINE_COLUMNS)
    lines = _data_lines(decode_cp1250(F.col("content")))
    short = F.exists("lines", lambda line: F.size(F.split(line, "\t", n)) < n)
    return (
        raw_files.filter(F.col("kind") == kind)
        .select("batch_id", "file_name", "received_at", has_undefined_bytes(F.col("content")).alias("undefined"), lines.alias("lines"))
        .withColumn("problem", F.when(F.col("undefined"), "undecodable").when(short, "short_line"))
        .drop("undefined")
    )


def file_rows(files: DataFrame, kind: str, *extra: str) -> DataFrame:
    """The staged rows of ``decoded_files`` without a problem: ``batch_id``, ``row_no`` from 1, the fields, ``received_at``."""
    columns = HEADER_COLUMNS if kind == "headers" else LINE_COLUMNS
    fields = F.split(F.col("line"), "\t", len(columns))
    return (
        files.filter(F.col("problem").isNull())
        .select("batch_id", "received_at", *extra, F.posexplode("lines").alias("pos", "line"))
        .select(
            "batch_id",
            (F.col("pos") + 1).cast("int").alias("row_no"),
            *[fields[i].alias(c) for i, c in enumerate(columns)],
            "received_at",
            *extra,
        )
    )


def parse_files(raw_files: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows of every readable file of ``kind``, and the files that cannot be read.

    ``unreadable`` lists their ``batch_id``, ``file_name`` and ``reason``.
    """
    files = decoded_files(raw_files, kind)
    unreadable = files.filter(F.col("problem").isNotNull()).select(
        "batch_id", "file_name", F.when(F.col("problem") == "undecodable", "undefined byte").otherwise("short line").alias("reason")
    )
    return file_rows(files, kind), unreadable


def raw_batches(raw_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batches of the raw file table and the deliveries rejected before any rule.

    Returns ``(batches, rejections)``: one row per batch with ``received_at``
    and ``loaded_by``; rejections (``batch_id``, ``rule``, ``detail``) for a
    batch with an unreadable file or without its header or line file.
    """
    batches = raw_files.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.max((F.col("kind") == "headers").cast("int")).alias("has_headers"),
        F.max((F.col("kind") == "lines").cast("int")).alias("has_lines"),
    )
    missing = batches.filter((F.col("has_headers") == 0) | (F.col("has_lines") == 0)).select(
        "batch_id",
        F.lit("encoding").alias("rule"),
        F.when(F.col("has_headers") == 0, F.lit("missing headers file"))
        .otherwise(F.lit("missing lines file"))
        .alias("detail"),
    )
    unreadable = []
    for kind in ("headers", "lines"):
        _, bad = parse_files(raw_files, kind)
        unreadable.append(
            bad.select("batch_id", F.lit("encoding").alias("rule"),
                       F.concat("file_name", F.lit(": "), "reason").alias("detail"))
        )
    rejections = missing.unionByName(unreadable[0]).unionByName(unreadable[1])
    return (
        batches.select("batch_id", "received_at", F.lit(None).cast("string").alias("loaded_by")),
        rejections,
    )


def stage_batches(rows: DataFrame, path: str) -> None:
    """Write staged rows per batch, replacing only the batches being staged again.

    A file's rows are produced inside the task that read the file, so each
    task writes the batches it holds and no shuffle is needed.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
