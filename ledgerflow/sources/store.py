"""The ledger store: Parquet tables a load writes and a later load reads.

Layout under one root folder:

``ledger/``           ledger lines, a folder for each load
``months/``           which load and batch supply a company-month, with its totals; appended to
``clients/``          the client register, appended to
``balances/``         opening and closing balances, rewritten after each load
``error_entries/``    one entry for each rejected batch, appended to
``error_log/``        the entries' details, appended to

A load replaces whole company-months: it writes its lines into a folder of
its own and then lists their months, and a month's last listing counts. So
the number of files follows the number of lines, not that of months, and a
load that stopped before its months were listed changes nothing. Every write
is idempotent: clients and log rows already present are not appended again
and balances are recomputed from the final months. A load stopped part way is
finished by running it again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.normalize import key
from ledgerflow.session import empty_frame, path_exists, spark_host

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("statement_no", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("issued_on", T.DateType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("client_tax_id", T.StringType()),
        T.StructField("line_no", T.StringType()),
        T.StructField("op_date", T.DateType()),
        T.StructField("amount", T.DecimalType(19, 4)),
        T.StructField("currency", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("sender_code", T.StringType()),
        T.StructField("recipient_code", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("period", T.StringType()),
        T.StructField("entity_id", T.StringType()),
    ]
)

MONTH_SCHEMA = (
    "period string, entity_id string, batch_id bigint, received_at timestamp_ntz, lines bigint, amount decimal(38,4), load bigint"
)

CLIENT_SCHEMA = "client_id bigint, client_name string, address string, client_tax_id string"
BALANCE_SCHEMA = "entity_id string, opening decimal(19,4), closing decimal(19,4)"
ERROR_SCHEMA = "error_id bigint, batch_id bigint, rule string, detail string, run_user string"


ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("error_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("run_user", T.StringType()),
        T.StructField("run_host", T.StringType()),
        T.StructField("detail_count", T.LongType()),
    ]
)


class LedgerStore:
    """Read and write the tables of one ledger store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        """Whether a write of the table was ever completed; a folder that a stopped write left does not count."""
        return path_exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def _read(self, table: str, schema) -> DataFrame:
        if self._exists(table):
            return self.spark.read.schema(schema).parquet(self.path(table))
        return empty_frame(self.spark, schema)

    # ---- readers -------------------------------------------------------------

    def ledger(self) -> DataFrame:
        if not self._exists("months"):
            return empty_frame(self.spark, LEDGER_SCHEMA)
        schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("load", T.LongType())])
        lines = self.spark.read.schema(schema).parquet(self.path("ledger"))
        return lines.join(self.months().select("load", "batch_id"), ["load", "batch_id"], "left_semi").select(*LEDGER_SCHEMA.names)

    def months(self) -> DataFrame:
        """One row per company-month of the ledger: the batch that supplies it, its number of lines and their total."""
        columns = ["batch_id", "received_at", "lines", "amount"]
        latest = self._read("months", MONTH_SCHEMA).groupBy("period", "entity_id").agg(F.max(F.struct("load", *columns)).alias("m"))
        return latest.select("period", "entity_id", *(F.col("m")[c].alias(c) for c in (*columns, "load")))

    def clients(self) -> DataFrame:
        return self._read("clients", CLIENT_SCHEMA)

    def balances(self) -> DataFrame:
        return self._read("balances", BALANCE_SCHEMA)

    def error_log(self) -> DataFrame:
        return self._read("error_log", ERROR_SCHEMA)

    def entries(self) -> DataFrame:
        return self._read("error_entries", ENTRY_SCHEMA)

    def has_clients(self) -> bool:
        return self._exists("clients")

    # ---- writers ---------------------------------------------------------------

    def write_months(self, lines: DataFrame) -> None:
        """Replace each company-month present in ``lines``, leaving all others.

        All lines of a month come from one batch. The months are listed from
        the lines as written, once all of them are.
        """
        self.list_months(self.write_lines(lines))

    def write_lines(self, lines: DataFrame) -> int:
        """Write a load's lines, which the ledger holds only once ``list_months`` is given the number returned."""
        last = self._read("months", MONTH_SCHEMA).agg(F.max("load")).first()[0] or 0
        load = max(time.time_ns() // 1000, last + 1)
        lines.select(*LEDGER_SCHEMA.names).write.parquet(f"{self.path('ledger')}/load={load}")
        return load

    def list_months(self, load: int) -> None:
        """Let the lines of a load supply their company-months."""
        path = f"{self.path('ledger')}/load={load}"
        written = self.spark.read.schema(LEDGER_SCHEMA).parquet(path).groupBy("period", "entity_id", "batch_id", "received_at").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(38,4)").alias("amount")
        )
        written.withColumn("load", F.lit(load)).write.mode("append").parquet(self.path("months"))

    def append_clients(self, clients: DataFrame) -> None:
        """Append clients whose name and tax ID keys the store does not hold yet."""
        existing = self.clients().select(key("client_name").alias("_n"), key("client_tax_id").alias("_t"))
        fresh = (
            clients.withColumns({"_n": key("client_name"), "_t": key("client_tax_id")})
            .join(existing, ["_n", "_t"], "left_anti")
            .select("client_id", "client_name", "address", "client_tax_id")
        )
        fresh.write.mode("append").parquet(self.path("clients"))

    def write_balances(self, balances: DataFrame) -> None:
        """Rewrite the balance table; the new rows are materialised before the old are replaced."""
        staged = f"{self.root}/_balances-{uuid.uuid4().hex}"
        balances.select("entity_id", "opening", "closing").write.parquet(staged)
        self.spark.read.parquet(staged).write.mode("overwrite").parquet(self.path("balances"))

    def log_rejections(self, details: DataFrame) -> None:
        """Log rejected batches that the log lacks: details first, so that an entry never stands without them."""
        self.append_errors(details)
        entries = self.error_log().groupBy("error_id", "batch_id", F.col("rule").alias("message"), "run_user").agg(
            F.count(F.lit(1)).alias("detail_count")
        )
        self.append_entries(entries.withColumns({"logged_at": F.localtimestamp(), "run_host": F.lit(spark_host(self.spark))}))

    def append_entries(self, entries: DataFrame) -> None:
        """Append the parent entries of batches that have none yet; entries already stored stay as they are."""
        logged = self.entries().select("batch_id")
        entries.join(logged, "batch_id", "left_anti").select(*(f.name for f in ENTRY_SCHEMA.fields)).write.mode("append").parquet(
            self.path("error_entries")
        )

    def append_errors(self, errors: DataFrame) -> None:
        """Append log rows of batches not logged yet, so a repeated load logs each batch once."""
        logged = self.error_log().select("batch_id").distinct()
        errors.join(logged, "batch_id", "left_anti").select(
            "error_id", "batch_id", "rule", "detail", "run_user"
        ).write.mode("append").parquet(self.path("error_log"))


def store_exists(spark: SparkSession, root: str) -> bool:
    return LedgerStore(spark, root)._exists("months")

