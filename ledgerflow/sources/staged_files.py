"""Delivered files staged under a manifest that says which of them count.

A batch has one header file and one line file that count: the one received
last. Rows are staged per batch and carry their file's name. The manifest is
written after them and decides what a reader sees, so a file that cannot be
read, or a newer one, takes the rows of an earlier file out of sight without
touching them. If a run stops before its manifest is written, running it again
finishes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize, path_exists
from ledgerflow.sources.files import HEADER_COLUMNS, LINE_COLUMNS, decoded_files, file_rows, stage_batches
from ledgerflow.sources.store import LedgerStore

KINDS = {"headers": HEADER_COLUMNS, "lines": LINE_COLUMNS}

MANIFEST_SCHEMA = (
    "file_name string, batch_id bigint, kind string, status string, problem string, staged_rows bigint, "
    "received_at timestamp_ntz, run int"
)


class FileStage:
    """Staged rows, the manifest of files and the log of those that cannot be read, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = LedgerStore(spark, f"{root}/log")

    def manifest(self) -> DataFrame:
        """All files ever staged, once for each run that had them."""
        path = f"{self.root}/manifest"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)

    def current(self) -> DataFrame:
        """The file that counts for each batch and kind."""
        return _latest(self.manifest().filter("status != 'replaced'"))

    def rows(self, kind: str) -> DataFrame:
        """The staged rows of the files of ``kind`` that count."""
        fields = ", ".join(f"{name} string" for name in KINDS[kind])
        schema = f"batch_id bigint, row_no int, {fields}, received_at timestamp_ntz, file_name string"
        path = f"{self.root}/{kind}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).drop("file_name")
        staged = self.current().filter((F.col("kind") == kind) & (F.col("status") == "staged")).select("batch_id", "file_name")
        return self.spark.read.schema(schema).parquet(path).join(staged, ["batch_id", "file_name"], "left_semi").drop("file_name")

    def stage(self, raw_files: DataFrame) -> DataFrame:
        """Stage delivered files, log those that cannot be read, and return what became of each.

        ``raw_files(file_name, batch_id, kind, received_at, content)`` may hold new files only or earlier ones as well.
        A file that is older than one already staged for its batch and kind is replaced by it at once.
        """
        known = self.manifest()
        run = (known.agg(F.max("run")).first()[0] or 0) + 1
        about = ["file_name", "batch_id", "kind", "received_at"]
        delivered = raw_files.filter(F.col("kind").isin(*KINDS)).select(*about, F.lit(run).alias("run"))
        # Decided on names and times alone; no file is opened for it.
        counting = _latest(delivered.unionByName(self.current().select(*about, "run"))).filter(F.col("run") == run)
        counting = materialize(counting.select("file_name"), "counting-files")
        reports = []
        for kind in KINDS:
            files = decoded_files(raw_files.join(counting, "file_name", "left_semi"), kind)
            stage_batches(file_rows(files, kind, "file_name"), f"{self.root}/{kind}")
            reports.append(
                files.select(
                    "file_name",
                    F.when(F.col("problem").isNull(), "staged").otherwise("rejected").alias("status"),
                    "problem",
                    F.when(F.col("problem").isNull(), F.size("lines")).otherwise(0).cast("long").alias("staged_rows"),
                )
            )
        judged = reduce(DataFrame.unionByName, reports)
        report = materialize(
            delivered.join(judged, "file_name", "left").select(
                "file_name", "batch_id", "kind", F.coalesce("status", F.lit("replaced")).alias("status"), "problem",
                F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"), "received_at", "run",
            ),
            "file-report",
        )
        self.log.log_rejections(
            report.filter("status = 'rejected'").select(
                F.col("batch_id").alias("error_id"),
                "batch_id",
                F.lit("encoding").alias("rule"),
                F.concat("file_name", F.lit(": "), "problem").alias("detail"),
                F.lit(None).cast("string").alias("run_user"),
            )
        )
        report.write.mode("append").parquet(f"{self.root}/manifest")
        return report.drop("received_at", "run")


def _latest(files: DataFrame) -> DataFrame:
    """For each batch and kind the file received last, then the one with the greatest name, as staged last."""
    newest = Window.partitionBy("batch_id", "kind").orderBy(F.desc("received_at"), F.desc("file_name"), F.desc("run"))
    return files.withColumn("_place", F.row_number().over(newest)).filter("_place = 1").drop("_place")
