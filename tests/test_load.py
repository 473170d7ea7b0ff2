"""What a load writes, and in which order it counts. All deliveries are made up."""

import datetime as dt

import pytest

from ledgerflow.plans.ledger import LedgerPlan
from ledgerflow.plans.load import load_batches
from ledgerflow.plans.validation import BatchChecks
from ledgerflow.sources.store import LedgerStore
from ledgerflow.sources.tables import Inputs
from tests import sample


@pytest.fixture(scope="module")
def inputs(spark):
    late = dt.datetime(2023, 6, 3, 8, 0)
    unknown = sample.lines(2, late)
    unknown[0][11] = "Q99"
    folder = sample.write_tables(spark, sample.headers() + sample.headers(2, late), sample.lines() + unknown)
    return Inputs(spark, folder)


def test_details_are_looked_for_under_the_rules_that_rejected_a_batch_only(inputs, monkeypatch):
    def not_asked_for(self):
        raise AssertionError("no batch fails under this rule")

    for rule in ("wide_values", "unreadable_values", "unique_statements", "sender_accounts", "client_address"):
        monkeypatch.setattr(BatchChecks, rule, not_asked_for)
    log = BatchChecks.from_inputs(inputs).error_log().collect()
    assert [(r.batch_id, r.rule, r.detail) for r in log] == [(2, "recipient_accounts", "Q99")]


def test_months_count_only_once_rejected_batches_are_logged(spark, inputs, tmp_path, monkeypatch):
    def stopped(self, details):
        raise OSError("disk full")

    store = LedgerStore(spark, str(tmp_path))
    with monkeypatch.context() as broken:
        broken.setattr(LedgerStore, "log_rejections", stopped)
        with pytest.raises(OSError, match="disk full"):
            load_batches(LedgerPlan.from_inputs(inputs), store)
    assert store.ledger().count() == 0
    assert load_batches(LedgerPlan.from_inputs(inputs), store).count() == len(sample.LINES)
    assert [r.batch_id for r in store.entries().collect()] == [2]
