"""Input tables of a statement load, read lazily from one folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Tables a load may read; each is ``<folder>/<name>.parquet``.
INPUT_TABLES = (
    "stmt_headers",
    "stmt_lines",
    "deliveries",
    "raw_files",
    "firms",
    "bank_accounts",
    "client_addresses",
    "client_register",
    "opening_balances",
    "booked_balances",
    "form_versions",
    "filing_requests",
)


@dataclass
class Inputs:
    """Named input DataFrames.

    Tables come from ``folder`` on first use unless they were supplied
    directly, which lets a caller substitute any table (for example staged
    rows produced from raw files, or a stream's accumulated rows).
    """

    spark: SparkSession
    folder: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder", "tables"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self.tables[name] = self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))
        return self.tables[name]

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        """A copy in which the given tables replace those of the folder."""
        merged = dict(self.tables)
        merged.update(tables)
        return Inputs(self.spark, self.folder, merged)


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)
