"""Steps over ledger lines take more tasks for more lines, and give the same rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow import jobs
from ledgerflow.operators.ids import sequential_ids
from ledgerflow.plans import analytics, staging
from tests import sample


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(staging, "TASK_LINES", 10)


@pytest.fixture
def folder(spark):
    """Twelve months of one company, 84 lines; the first month has one line twice."""
    months = [(n, dt.datetime(2023, 6, n, 8, 0), f"2022{n:02d}") for n in range(1, 13)]
    lines = [line for month in months for line in sample.lines(*month)]
    again = [*lines[0][:1], 8, "8", *lines[0][3:]]
    return sample.write_tables(spark, [h for month in months for h in sample.headers(*month)], [*lines, again])


def _tasks(df) -> int:
    return df.rdd.getNumPartitions()


def test_numbering_sorts_in_tasks_of_bounded_size(spark, small_tasks):
    numbered = sequential_ids(spark.range(200), ["id"], "n")
    assert numbered.filter("n != id + 1").count() == 0
    assert len(numbered.inputFiles()) == 21  # a file for each task of the sort


def test_lines_are_numbered_within_their_statements(spark, folder, small_tasks):
    rows = jobs.assign_ledger_keys(spark, folder).orderBy("line_id").collect()
    assert [r.line_id for r in rows] == list(range(1, 86))
    assert [r.statement_id for r in rows] == sorted(r.statement_id for r in rows)
    assert len({r.statement_id for r in rows}) == 48


def test_copies_are_counted_in_tasks_of_bounded_size(spark, folder, small_tasks):
    found = jobs.duplicate_statement_lines(spark, folder)
    assert _tasks(found) == 9
    assert [(r.period, r.statement_no, r.amount, r.copies) for r in found.collect()] == [("202201", "A1", Decimal("212.4000"), 2)]


def test_payments_are_scored_in_tasks_of_bounded_size(spark, small_tasks):
    lines = [(1, n, "MK07", "202305", f"R{n % 40}", Decimal(100 + n % 7)) for n in range(199)] + [(1, 199, "MK07", "202305", "R99", Decimal(90000))]
    ledger = spark.createDataFrame(lines, "batch_id long, row_no int, entity_id string, period string, recipient_code string, amount decimal(19,4)")
    scored = analytics.flag_unusual_payments(ledger)
    assert _tasks(scored) == 21
    assert scored.count() == 200 and [r.row_no for r in scored.filter("flagged").collect()] == [199]
