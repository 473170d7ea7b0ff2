"""Stored dictionaries of a ledger: rows are added by key and never changed.

A seed row is stored only if no stored row has its key; keys compare in upper
case without trailing spaces. A dictionary may also be seeded as a whole, and
then takes rows only while it is empty. A dictionary counts as empty until a
first write of it was completed, so whatever a stopped one left is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.normalize import key
from ledgerflow.session import path_exists


class Dictionary:
    """One stored table with a key column."""

    def __init__(self, spark: SparkSession, path: str, key_column: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.key_column = key_column
        self.schema = schema

    def _written(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path) if self._written() else self.spark.createDataFrame([], self.schema)

    def seed(self, seeds: DataFrame, only_if_empty: bool = False) -> None:
        """Add the seed rows whose keys are new; of those sharing a key, the one whose key text comes first."""
        first = F.min(F.struct(self.key_column, *(name for name in self.schema.names if name != self.key_column)))
        fresh = seeds.groupBy(key(self.key_column).alias("_key")).agg(first.alias("row"))
        if self._written():
            stored = self.rows()
            if only_if_empty and not stored.isEmpty():
                return
            fresh = fresh.join(stored.select(key(self.key_column).alias("_key")), "_key", "left_anti")
        fresh.select(*(F.col("row")[name].alias(name) for name in self.schema.names)).write.mode(
            "append" if self._written() else "overwrite"
        ).parquet(self.path)
