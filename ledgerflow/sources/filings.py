"""Statement filings as files: one XML file for each request, in a folder of its own.

``write_filings`` streams a document's fragments in order into its file, so a
filing may be larger than a task's memory. Writing again replaces the files of
the requests written and leaves those of others alone.

``read_filings`` reads such files with Spark's XML reader, whatever wrote them,
and ``check_filings`` tells for every file whether it parses and whether its
control totals are those of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize

# A transaction row's elements, in the order in which a filing prints them, and what they hold.
ROW_ELEMENTS = {
    "NumerWiersza": "row_label",
    "DataOperacji": "op_date",
    "NazwaPodmiotu": "client_name",
    "OpisOperacji": "description",
    "KwotaOperacji": "amount",
    "RachunekBankowyKlienta": "account_no",
}

_SCHEMA = f"""
    `tns:Naglowek` struct<`tns:DataWytworzeniaJPK`: string, `tns:DataOd`: string>,
    `tns:Podmiot1` struct<`tns:IdentyfikatorPodmiotu`: struct<`etd:NIP`: string>>,
    `tns:WyciagWiersz` array<struct<{", ".join(f"`tns:{name}`: string" for name in ROW_ELEMENTS)}>>,
    `tns:WyciagCtrl` struct<`tns:LiczbaWierszy`: string, `tns:SumaObciazen`: string>,
    damaged string,
    request_id bigint
"""


def write_filings(fragments: DataFrame, path: str) -> None:
    """Write ``fragments(request_id, section, ordinal, fragment)`` as ``<path>/request_id=<id>/<one file>``."""
    (
        fragments.repartition("request_id")
        .sortWithinPartitions("request_id", "section", "ordinal")
        .select("request_id", "fragment")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_id")
        .text(path)
    )


def _element(*names: str) -> Column:
    found = F.col(f"`{names[0]}`")
    for name in names[1:]:
        found = found[name]
    return found


def filing_files(spark: SparkSession, path: str) -> DataFrame:
    """``(request_id, file_path)`` of every file under ``path``, whether it parses or not; Spark passes over files of no bytes."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("request_id").cast("long").alias("request_id"), F.col("path").alias("file_path"))


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file that parses, with its texts as printed.

    ``rows`` holds the transaction rows in file order, ``row_count`` and
    ``debits`` the control totals. Damaged files are left out.
    """
    parsed = (
        spark.read.format("xml")
        .schema(_SCHEMA)
        .option("rowTag", "tns:JPK")
        .option("ignoreSurroundingSpaces", "false")
        .option("columnNameOfCorruptRecord", "damaged")
        .option("ignoreCorruptFiles", "true")  # a file cut off inside a character ends only its own reading
        .load(path)
        .withColumn("file_path", F.col("_metadata.file_path"))
    )
    rows = F.transform(
        F.coalesce(F.col("`tns:WyciagWiersz`"), F.array()),
        lambda row: F.struct(*(row[f"tns:{name}"].alias(column) for name, column in ROW_ELEMENTS.items())),
    )
    return parsed.filter("damaged IS NULL").select(
        "request_id",
        "file_path",
        _element("tns:Naglowek", "tns:DataWytworzeniaJPK").alias("created_at"),
        _element("tns:Naglowek", "tns:DataOd").alias("date_from"),
        _element("tns:Podmiot1", "tns:IdentyfikatorPodmiotu", "etd:NIP").alias("tax_id"),
        rows.alias("rows"),
        _element("tns:WyciagCtrl", "tns:LiczbaWierszy").try_cast("long").alias("row_count"),
        _element("tns:WyciagCtrl", "tns:SumaObciazen").alias("debits"),
    )


def check_filings(spark: SparkSession, path: str) -> DataFrame:
    """``(request_id, file_path, row_count, debits, valid)`` of every file under ``path``, read back from it.

    A file is valid if it parses, prints as many rows as it says, and their amounts add up to its debit total.
    """
    money = "decimal(38,2)"
    total = F.aggregate("rows", F.lit(0).cast(money), lambda sum_, row: (sum_ + row["amount"].try_cast(money)).cast(money))
    read = read_filings(spark, path).select(
        "request_id", "row_count", "debits", ((F.col("row_count") == F.size("rows")) & (F.col("debits").try_cast(money) == total)).alias("valid")
    )
    return filing_files(spark, path).join(read, "request_id", "left").select(
        "request_id", "file_path", "row_count", "debits", F.coalesce("valid", F.lit(False)).alias("valid")
    )


def import_filings(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Read an archive of filings back into one table of typed transactions, ``<target>/transactions``.

    Of the filings for one tax ID and first day, the one created last counts,
    then the one with the greatest request ID. Files that do not parse are
    listed in ``<target>/damaged`` and count for nothing. Texts are taken as
    printed; an empty one stays an empty text.
    """
    parsed = materialize(read_filings(spark, path), "parsed-filings")
    filing_files(spark, path).join(parsed.select("request_id"), "request_id", "left_anti").write.mode("overwrite").parquet(f"{target}/damaged")
    latest = parsed.groupBy("tax_id", "date_from").agg(
        F.max(F.struct(F.col("created_at").try_cast("timestamp_ntz").alias("created"), "request_id"))["request_id"].alias("request_id")
    )
    rows = parsed.join(latest.select("request_id"), "request_id", "left_semi").select(
        "request_id", "tax_id", F.col("date_from").try_cast("date").alias("date_from"), F.posexplode("rows").alias("position", "row")
    )
    types = {"op_date": "date", "amount": "decimal(19,2)"}
    fields = [
        F.col("row")[name].try_cast(types[name]).alias(name) if name in types else F.coalesce(F.col("row")[name], F.lit("")).alias(name)
        for name in ROW_ELEMENTS.values()
    ]
    rows.select("request_id", (F.col("position") + 1).cast("long").alias("ordinal"), "tax_id", "date_from", *fields).write.mode(
        "overwrite"
    ).parquet(f"{target}/transactions")
    return spark.read.parquet(f"{target}/transactions")
