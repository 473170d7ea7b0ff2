"""Earlier states of the ledger, changes between them and later loads of rejected batches. All deliveries are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow import jobs
from ledgerflow.plans.ledger import LedgerPlan
from ledgerflow.plans.load import load_batches, reload_rejected
from ledgerflow.plans.reports import ReportPlan
from ledgerflow.sources.tables import Inputs
from tests import sample


def day(number):
    return dt.datetime(2023, 6, number, 8, 0)


def delivery(batch, received, period="202305", change=lambda rows: rows):
    return sample.headers(batch, received, period), change(sample.lines(batch, received, period))


def repriced(rows):
    """One line costs more, one is gone, and one is there twice."""
    rows[0][8] = "300"
    return [*rows[:6], rows[5][:1] + [8] + rows[5][2:]]


def unknown_account(rows):
    rows[0][11] = "Q99"
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    deliveries = [
        delivery(1, day(2)),
        delivery(2, day(4)),  # the same lines again
        delivery(3, day(8), change=repriced),
        delivery(4, day(9), change=unknown_account),  # rejected
        delivery(5, day(5), period="202304"),
        delivery(6, day(1), period="202304", change=unknown_account),  # rejected, and older than batch 5
    ]
    requests = [
        (1, "mk07 ", "202305", day(3), "xml"),  # a later request counts instead
        (2, "MK07", "202305", day(5), "xml"),
        (3, "MK07", "202304", day(3), None),  # requested before the month was there
        (4, "MK07", "202303", day(3), "xml"),
        (5, "MK99", "202305", day(3), "xml"),
        (6, "MK07", "202305", day(9), "headers"),
    ]
    headers, lines = ([row for d in deliveries for row in d[part]] for part in (0, 1))
    return sample.write_tables(spark, headers, lines, requests=requests)


def test_corrections_are_due_where_lines_differ(spark, folder):
    got = sorted(map(tuple, jobs.filing_corrections_due(spark, folder).collect()))
    assert got == [
        (2, "MK07", "202305", 2, 3, 2, 2, Decimal("-12.6500")),  # 300 for 212.40, 49.75 for 150
        (3, "MK07", "202304", None, 5, 0, 7, Decimal("5000.0000")),
    ]


def test_a_reload_with_equal_lines_needs_no_correction(spark):
    headers, lines = (a + b for a, b in zip(delivery(1, day(2)), delivery(2, day(8))))
    folder = sample.write_tables(spark, headers, lines)
    assert jobs.filing_corrections_due(spark, folder).collect() == []


def up_to(spark, folder, batches):
    inputs = Inputs(spark, folder)
    kept = {name: inputs.table(name).filter(f"batch_id IN ({batches})") for name in ("deliveries", "stmt_headers", "stmt_lines")}
    return LedgerPlan.from_inputs(inputs.with_tables(**kept))


def test_rejected_batches_load_once_their_accounts_are_known(spark, folder, tmp_path):
    inputs = Inputs(spark, folder)
    store = jobs.new_store(spark)
    load_batches(LedgerPlan.from_inputs(inputs), store)
    same = sorted(map(tuple, reload_rejected(inputs, store).collect()))
    assert same == [(b, "recipient_accounts", "recipient_accounts", "rejected", 0) for b in (4, 6)]
    added = spark.createDataFrame([("Q99", "7" * 26)], inputs.bank_accounts.schema)
    mended = inputs.with_tables(bank_accounts=inputs.bank_accounts.unionByName(added))
    for _ in range(2):  # the second run changes nothing
        got = sorted(map(tuple, reload_rejected(mended, store).collect()))
        assert got == [(4, "recipient_accounts", None, "loaded", 7), (6, "recipient_accounts", None, "outdated", 0)]
        columns = [c for c in LedgerPlan.from_inputs(mended).ledger().columns if c != "client_id"]
        at_once = LedgerPlan.from_inputs(mended).ledger().select(*columns)
        assert sorted(map(repr, store.ledger().select(*columns).collect())) == sorted(map(repr, at_once.collect()))
        assert {r.batch_id for r in store.entries().collect()} == {4, 6}
        assert {r.entity_id: r.closing for r in store.balances().collect()}["MK07"] == Decimal("2500")


def test_reports_write_requested_months_only(spark, folder):
    inputs = Inputs(spark, folder)
    asked = inputs.filing_requests.filter("request_id = 3")
    plan = ReportPlan(LedgerPlan.from_inputs(inputs), asked)
    assert {(r.batch_id, r.period) for r in plan.lines.collect()} == {(5, "202304")}
    whole = {r.request_id: (r.debits_reference, r.debits_period) for r in plan.filing_controls().collect()}
    assert whole == {3: ("9987.35", "5000.00")}


def test_companies_net_what_they_paid_each_other(spark):
    from ledgerflow.plans.analytics import intercompany_balances

    rows = [("A", "202305", "PLN", "a1", "b1", "10"), ("A", "202305", "pln ", "a1", "B1 ", "5"), ("A", "202305", "EUR", "a1", "b1", "7"),
            ("B", "202305", "PLN", "b1", "a1", "4"), ("B", "202305", "PLN", "b1", "a1", "-1"), ("B", "202305", "PLN", "b1", "x", "9"),
            ("B", "202306", "PLN", "a1", "b1", "3"),  # sent from the other company's account, to its own
            ("C", "202306", "PLN", "t", "a1", "2"), ("B", "202306", "PLN", "t", "t", "8"), ("A", "202306", "PLN", "a1", "t", "1")]
    ledger = spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows],
                                   "entity_id string, period string, currency string, sender_code string, recipient_code string, amount decimal(19,4)")
    got = {tuple(r)[:4]: tuple(map(int, tuple(r)[4:])) for r in intercompany_balances(ledger).collect()}
    assert got == {
        ("202305", "PLN", "A", "B"): (15, 3, 12, 4),
        ("202305", "EUR", "A", "B"): (7, 0, 7, 1),
        ("202306", "PLN", "A", "C"): (0, 2, -2, 1),
        # Account t is sent from by B and C equally often, so it belongs to B.
        ("202306", "PLN", "A", "B"): (1, 0, 1, 1),
    }
