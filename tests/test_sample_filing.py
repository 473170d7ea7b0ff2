"""The sample delivery end to end: validation, ledger, reports and the XML filing."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans.filing import TNS_URI, assemble_small, filing_fragments
from tests import sample

NS = {"tns": TNS_URI, "etd": "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2018/08/24/eD/DefinicjeTypy/"}


@pytest.fixture(scope="module")
def golden(spark):
    return sample.write_tables(spark, sample.headers(), sample.lines())


def test_batch_accepted_and_nothing_logged(spark, golden):
    out = jobs.validate_batches(spark, golden).collect()
    assert [(r.batch_id, r.status, r.rule, r.header_rows, r.line_rows) for r in out] == [(1, "accepted", None, 4, 7)]
    assert jobs.error_log(spark, golden).count() == 0


def test_ledger_and_balances(spark, golden):
    ledger = jobs.ledger_lines(spark, golden)
    assert ledger.count() == 7
    assert jobs.add_clients(spark, golden).count() == 4
    bal = {r.entity_id: (str(r.opening), str(r.closing)) for r in jobs.closing_balances(spark, golden).collect()}
    assert bal == {"MK07": ("12500.0000", "7500.0000"), "MK08": ("640.0000", "640.0000")}


def test_filing_sections(spark, golden):
    header = jobs.filing_header(spark, golden).first()
    assert (header.created_at, header.date_from, header.date_to, header.office_code) == (
        "2023-06-06T07:08:09.120", "2023-05-01", "2023-05-31", "0420")
    assert jobs.filing_entity(spark, golden).first().nip == "7319999990"
    acct = jobs.filing_account(spark, golden).first()
    assert acct.account_reference == acct.account_period == sample.ACCOUNTS["S01"]
    bal = jobs.filing_balances(spark, golden).first()
    assert (bal.opening_text, bal.closing_text) == ("12500.0000", "7500.0000")
    ctl = jobs.filing_controls(spark, golden).first()
    assert (ctl.row_count, ctl.debits_reference, ctl.debits_period, ctl.credits) == (7, "5000.00", "5000.00", "0")
    rows = sorted(jobs.filing_rows(spark, golden).collect(), key=lambda r: r.ordinal)
    assert [r.row_label for r in rows] == ["A1", "A1", "A2", "B7", "C3", "C3", "C3"]
    assert [r.amount_text for r in rows][:2] == ["212.40", "87.60"]
    assert rows[0].account_no == sample.ACCOUNTS["R10"]
    assert rows[0].client_name == "Piekarnia Zorza"


def test_document_is_namespaced_xml(spark, golden):
    from ledgerflow.plans.ledger import LedgerPlan
    from ledgerflow.plans.reports import ReportPlan
    from ledgerflow.sources.tables import Inputs

    inputs = Inputs(spark, golden)
    doc = assemble_small(filing_fragments(ReportPlan(LedgerPlan.from_inputs(inputs), inputs.filing_requests)))
    text = doc.first().document
    root = ET.fromstring(text)
    assert root.tag == f"{{{TNS_URI}}}JPK"
    assert root.find("tns:Salda/tns:SaldoKoncowe", NS).text == "7500.0000"
    assert root.find("tns:Podmiot1/tns:IdentyfikatorPodmiotu/etd:NIP", NS).text == "7319999990"
    assert [e.text for e in root.findall("tns:WyciagWiersz/tns:KwotaOperacji", NS)][-1] == "150.00"
    assert root.find("tns:WyciagCtrl/tns:SumaObciazen", NS).text == "5000.00"


def test_every_balance_row_is_printed(spark):
    from decimal import Decimal

    from ledgerflow.plans.ledger import LedgerPlan
    from ledgerflow.plans.reports import ReportPlan
    from ledgerflow.sources.tables import Inputs

    folder = sample.write_tables(spark, sample.headers(), sample.lines(),
                                 balances=[("MK07", Decimal("12500"), None), ("mk07", Decimal("9000"), None)])
    inputs = Inputs(spark, folder)
    doc = assemble_small(filing_fragments(ReportPlan(LedgerPlan.from_inputs(inputs), inputs.filing_requests))).first()
    closing = [e.text for e in ET.fromstring(doc.document).findall("tns:Salda/tns:SaldoKoncowe", NS)]
    assert sorted(closing) == ["4000.0000", "7500.0000"]


def test_reports(spark):
    folder = sample.write_tables(
        spark, sample.headers(), sample.lines(),
        requests=[(1, "MK07", "202305", dt.datetime(2023, 6, 4), "headers"),
                  (2, "mk07 ", "202305", dt.datetime(2023, 6, 4), "Details"),
                  (3, "MK07", "202305", dt.datetime(2023, 6, 4), None)],
    )
    heads = jobs.report_headers(spark, folder).collect()
    assert len(heads) == 7 and heads[0].seler_addr == "21-077 Brzezina,Polna 5 m: 3"
    assert heads[2].cust_addr == "Bobrowo,ul.Leśna 19"
    details = jobs.report_details(spark, folder).collect()
    assert len(details) == 7 and {r.request_id for r in details} == {2}
    assert sorted({r.wb_id for r in details}) == [1, 2, 3, 4]
    for section in (jobs.filing_header, jobs.filing_entity, jobs.filing_account, jobs.filing_balances, jobs.filing_rows,
                    jobs.filing_controls):
        assert {r.request_id for r in section(spark, folder).collect()} == {3}


def _rule(spark, h, ln):
    folder = sample.write_tables(spark, h, ln)
    return [(r.status, r.rule) for r in jobs.validate_batches(spark, folder).collect()]


def test_negative_batches(spark):
    h, ln = sample.headers(), sample.lines()
    wide = [r[:] for r in h]
    wide[0][4] = "A12345"
    assert _rule(spark, wide, ln) == [("rejected", "width")]
    two = [r[:] for r in h]
    two[1][2] = "MK08"
    assert _rule(spark, two, ln) == [("rejected", "single_entity")]
    months = [r[:] for r in h]
    months[1][3] = "202304"
    assert _rule(spark, months, ln) == [("rejected", "single_period")]
    repeated = h + [h[0][:1] + [5] + h[0][2:]]
    unknown_sender = [r[:] for r in ln]
    unknown_sender[0][10] = "ZZZ999"
    assert _rule(spark, repeated, unknown_sender) == [("rejected", "unique_statements")]
    assert _rule(spark, h, [r for r in ln if r[5] != "A2"]) == [("rejected", "headers_have_lines")]
    assert _rule(spark, h, unknown_sender) == [("rejected", "sender_accounts")]
    open_month = [r[:3] + ["202702"] + r[4:] for r in h]
    open_lines = [r[:4] + ["202702"] + r[5:] for r in ln]
    assert _rule(spark, open_month, open_lines) == [("rejected", "closed_period")]
    bad_amount = [r[:] for r in ln]
    bad_amount[2][8] = "1e3"
    assert _rule(spark, h, bad_amount) == [("rejected", "unparsable")]
    # A line whose statement has no header is dropped, not rejected.
    extra = ln + [[1, 9, "9", "MK07", "202305", "Z9", "01.05.2023", "PLN", "5", "x", "S01", "R10", *ln[0][-3:]]]
    assert _rule(spark, h, extra) == [("accepted", None)]


def test_error_log_names_only_first_rule(spark):
    h, ln = sample.headers(), sample.lines()
    repeated = h + [h[0][:1] + [5] + h[0][2:]]
    unknown_sender = [r[:] for r in ln]
    unknown_sender[0][10] = "ZZZ999"
    folder = sample.write_tables(spark, repeated, unknown_sender)
    log = jobs.error_log(spark, folder).collect()
    assert [(r.rule, r.detail) for r in log] == [
        ("unique_statements", "Podm:MK07 / NUM:A1 / MIES:202305  / Ile razy:2")]


def test_reload_replaces_month(spark):
    later = dt.datetime(2023, 6, 10)
    h2 = [r for r in sample.headers(batch_id=2, received=later) if r[4] != "C3"]
    l2 = [r for r in sample.lines(batch_id=2, received=later) if r[5] != "C3"]
    folder = sample.write_tables(spark, sample.headers() + h2, sample.lines() + l2)
    ledger = jobs.post_statement_batches(spark, folder)
    assert ledger.select("batch_id").distinct().collect()[0][0] == 2
    assert ledger.count() == 4
    bal = {r.entity_id: str(r.closing) for r in jobs.closing_balances(spark, folder).collect()}
    assert bal["MK07"] == "9999.7500"
    replaced = jobs.replaced_months(spark, folder).collect()
    assert [(r.batch_id, r.winner_batch_id, r.lines_before, r.lines_after, r.statements_dropped)
            for r in replaced] == [(1, 2, 7, 4, 1)]


def test_two_months_scopes(spark):
    feb = dt.datetime(2023, 5, 5)
    hf = [r for r in sample.headers(batch_id=3, received=feb, period="202304") if r[4] == "A1"]
    lf = [r for r in sample.lines(batch_id=3, received=feb, period="202304") if r[1] == 1]
    lf[0][8] = "1000"
    folder = sample.write_tables(spark, sample.headers() + hf, sample.lines() + lf)
    roll = {r.period: (str(r.opening), str(r.debits), str(r.closing))
            for r in jobs.period_balance_rollforward(spark, folder).collect()}
    assert roll == {"202304": ("12500.0000", "1000.0000", "11500.0000"),
                    "202305": ("11500.0000", "5000.0000", "6500.0000")}
    ctl = jobs.filing_controls(spark, folder).first()
    assert (ctl.debits_reference, ctl.debits_period) == ("6000.00", "5000.00")
