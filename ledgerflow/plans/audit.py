"""Constraint audit of the stored dictionaries.

Parquet tables do not enforce keys, references or widths, so this job checks
them as queries and lists every offending value: duplicate keys, references
to missing parents, nulls and over-wide values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key
from ledgerflow.sources.tables import Inputs

# Widest value each stored column may hold.
WIDTHS = {
    "firms": {
        "entity_id": 4, "tax_id": 20, "name": 100, "country_code": 2, "country": 40, "province": 40,
        "county": 40, "municipality": 40, "street": 40, "house_no": 10, "flat_no": 40, "town": 40,
        "postcode": 6, "office_code": 5,
    },
    "bank_accounts": {"account_code": 10, "account_no": 26},
    "client_addresses": {"client_tax_id": 20, "city": 30, "street": 30},
    "client_register": {"client_name": 100, "address": 210, "client_tax_id": 20},
    "form_versions": {"valid_from": 6, "version": 150},
    "opening_balances": {"entity_id": 4},
}

# Columns allowed to be null.
NULLABLE = {"opening", "closing"}


def _row_key(table: str) -> Column:
    """The stored key of a row, as text."""
    if table == "firms":
        return F.col("entity_id")
    if table == "bank_accounts":
        return F.col("account_code")
    if table == "client_addresses":
        return F.col("client_tax_id")
    if table == "client_register":
        return F.col("client_id").cast("string")
    if table == "form_versions":
        return F.concat_ws("|", "report_type", "valid_from")
    return F.col("entity_id")


def _match_key(table: str) -> Column:
    """The key as compared: upper case without trailing spaces."""
    if table == "client_register":
        return F.col("client_id").cast("string")
    if table == "form_versions":
        return F.concat_ws("|", key("report_type"), key("valid_from"))
    return key(_row_key(table))


def _findings(table: str, rule: str, values: DataFrame) -> DataFrame:
    return values.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("value"))


def _duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    keyed = df.select(_match_key(table).alias("k"), _row_key(table).alias("stored"))
    dup = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("stored").alias("value")).filter("n >= 2")
    return _findings(table, "duplicate_key", dup)


def _missing_parent(table: str, df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    child = df.select(key(col).alias("k"), F.col(col).alias("stored")).filter(F.col("k").isNotNull())
    orphans = child.join(parent.select(key(parent_col).alias("k")), "k", "left_anti")
    return _findings(table, "missing_parent", orphans.groupBy("k").agg(F.min("stored").alias("value")))


def _nulls(table: str, df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c not in NULLABLE]
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    found = df.select(F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("value")).distinct()
    return _findings(table, "not_null", found)


def _too_wide(table: str, df: DataFrame) -> DataFrame:
    widths = WIDTHS.get(table, {})
    if not widths:
        return _findings(table, "too_wide", df.sparkSession.createDataFrame([], "value string"))
    cells = F.array(
        *[
            F.when(F.length(c) > w, F.concat(F.lit(c), F.lit("|"), F.coalesce(_row_key(table), F.lit(""))))
            for c, w in widths.items()
        ]
    )
    found = df.select(F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("value")).distinct()
    return _findings(table, "too_wide", found)


def audit_constraints(inputs: Inputs) -> DataFrame:
    """``(table_name, rule, value)`` for every constraint violation in the dictionaries."""
    tables = {name: inputs.table(name) for name in WIDTHS}
    parts = []
    for name in ("firms", "bank_accounts", "client_addresses", "client_register", "form_versions"):
        parts.append(_duplicate_keys(name, tables[name]))
    parts.append(
        _missing_parent("opening_balances", tables["opening_balances"], "entity_id", tables["firms"], "entity_id")
    )
    parts.append(
        _missing_parent(
            "client_register", tables["client_register"], "client_tax_id", tables["client_addresses"], "client_tax_id"
        )
    )
    for name, df in tables.items():
        parts.append(_nulls(name, df))
        parts.append(_too_wide(name, df))
    return reduce(DataFrame.unionByName, parts).distinct()
