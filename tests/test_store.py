"""Company-months replaced in a ledger store. The lines are made up."""

import glob

from pyspark.sql import functions as F

from ledgerflow.sources.store import LEDGER_SCHEMA, LedgerStore


def _lines(spark, batch, months):
    """Two lines of 1.5 for each month, all from one task."""
    rows = spark.createDataFrame([(f"M{m:03d}", n) for m in months for n in (1, 2)], "period string, row_no int").coalesce(1)
    known = {"period": F.col("period"), "row_no": F.col("row_no"), "entity_id": F.lit("MK07"), "amount": F.lit("1.5")}
    known["batch_id"] = F.col("row_no") * 0 + F.substring("period", 2, 3).cast("long") + 1000 * batch
    return rows.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields))


def test_files_follow_lines_and_the_last_load_of_a_month_counts(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    assert store.ledger().count() == 0
    store.write_months(_lines(spark, 1, range(40)))
    assert len(glob.glob(f"{tmp_path}/ledger/**/part-*", recursive=True)) == 1
    store.write_months(_lines(spark, 2, range(5)))
    # What a load leaves that stopped before its months were listed.
    _lines(spark, 3, range(9)).write.parquet(f"{tmp_path}/ledger/load=7")
    kept = store.ledger().groupBy((F.col("batch_id") / 1000).cast("int").alias("b")).count().collect()
    assert {r.b: r["count"] for r in kept} == {1: 70, 2: 10}
    assert {(r.lines, str(r.amount)) for r in store.months().collect()} == {(2, "3.0000")}
