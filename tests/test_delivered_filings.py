"""From delivered files to filings, stopped and resumed. The delivery is made up."""

import pytest

from ledgerflow import jobs
from ledgerflow.plans import staging
from ledgerflow.plans.validation import BatchChecks
from ledgerflow.sources import files, filings
from ledgerflow.sources.store import LedgerStore
from ledgerflow.sources.tables import Inputs
from tests import sample


def raw(rows, columns, fields):
    lines = ["\t".join(fields), *("\t".join(row[columns.index(name)] for name in fields) for row in rows)]
    return "".join(f"{line}\r\n" for line in lines).encode("cp1250")


@pytest.fixture(scope="module")
def inputs(spark):
    rows = []
    for batch, period in ((1, "202305"), (2, "202304"), (3, "202305")):
        headers, lines = sample.headers(batch, period=period), sample.lines(batch, period=period)
        if batch == 3:  # rejected, so the first delivery of the month stays
            lines[0][10] = "ZZZ"
        received = headers[0][-1]
        rows.append((f"h{batch}", batch, "headers", received, raw(headers, sample.HEADER_COLS, files.HEADER_COLUMNS)))
        rows.append((f"l{batch}", batch, "lines", received, raw(lines, sample.LINE_COLS, files.LINE_COLUMNS)))
    folder = sample.write_tables(spark, sample.headers(), sample.lines())
    delivered = spark.createDataFrame(rows, "file_name string, batch_id bigint, kind string, received_at timestamp_ntz, content binary")
    return Inputs(spark, folder).with_tables(raw_files=delivered)


def test_a_stopped_run_goes_on_after_its_last_stage(spark, inputs, tmp_path, monkeypatch):
    root = str(tmp_path / "job")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(filings, "write_filings", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.file_delivered_statements(inputs, root)
    monkeypatch.setattr(jobs, "_stage_rows", stopped)  # finished before, so not done again
    monkeypatch.setattr(jobs, "load_batches", stopped)
    want = [("MK07", "202304", 4, 7, "5000.00"), ("MK07", "202305", 4, 7, "5000.00")]
    for _ in range(2):
        assert sorted(map(tuple, jobs.file_delivered_statements(inputs, root).collect())) == want
    store = LedgerStore(spark, f"{root}/ledger-store")
    assert store.ledger().count() == 14
    assert [(r.batch_id, r.message, r.detail_count) for r in store.entries().collect()] == [(3, "sender_accounts", 1)]


def test_lines_are_read_and_brought_together_once(inputs):

    plan = BatchChecks.from_inputs(inputs).line_facts()._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("Initial Plan")[-1]
    assert initial.count("Exchange") == 1 and initial.count("FileScan parquet") == 1


def test_tasks_that_sort_lines_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(staging, "TASK_LINES", 10)
    batches = range(1, 21)
    folder = sample.write_tables(spark, [h for b in batches for h in sample.headers(b)], [line for b in batches for line in sample.lines(b)])
    checks = BatchChecks.from_inputs(Inputs(spark, folder))
    assert checks.lines.rdd.getNumPartitions() == checks.line_facts().rdd.getNumPartitions() == 15
    assert checks.lines.count() == 140
