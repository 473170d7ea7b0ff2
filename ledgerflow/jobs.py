"""Runnable jobs: each takes a Spark session and a folder of input tables.

Every function reads the named Parquet tables from ``folder`` and returns a
lazy ``DataFrame``; jobs whose purpose includes writing (the ledger load, its
restart, the balance seeding) write to a fresh store under the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import (
    amount,
    amount_text,
    clean_text,
    client_address,
    date,
    date_text,
    entity_address,
    key,
    period_first_day,
    period_last_day,
    tax_id_without_prefix,
)
from ledgerflow.operators.ids import sequential_ids
from ledgerflow.plans import analytics, versions
from ledgerflow.plans.audit import audit_constraints as _audit
from ledgerflow.plans.filing import filing_fragments
from ledgerflow.plans.history import filing_corrections
from ledgerflow.plans.ledger import (
    LedgerPlan,
    closing_balances as _closing_balances,
    ledger_keys,
    period_rollforward,
    seed_balances as _seed_balances,
)
from ledgerflow.plans.reports import ReportPlan
from ledgerflow.plans.staging import HEADER_DATES, in_tasks, staged_headers
from ledgerflow.plans.validation import BatchChecks
from ledgerflow.plans.load import load_batches, plan_for_store
from ledgerflow.session import materialize, path_exists, scratch_path
from ledgerflow.sources import filings, files
from ledgerflow.sources.change_feed import ChangeFeed
from ledgerflow.sources.dictionaries import Dictionary
from ledgerflow.sources.staged_files import FileStage
from ledgerflow.sources.store import LedgerStore
from ledgerflow.sources.tables import Inputs


def _batch_checks(spark: SparkSession, folder: str) -> BatchChecks:
    return BatchChecks.from_inputs(Inputs(spark, folder))


def _plan(spark: SparkSession, folder: str) -> LedgerPlan:
    return LedgerPlan.from_inputs(Inputs(spark, folder))


# ---- load rules -------------------------------------------------------------------


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered batch, accepted or rejected under its first failing rule; the rejected ones are logged."""
    checks = _batch_checks(spark, folder)
    new_store(spark, "batch-log").log_rejections(checks.error_log())
    return checks.outcomes()


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log of rejected batches: one row per distinct detail of the first failing rule."""
    store = new_store(spark, "batch-log")
    store.log_rejections(_batch_checks(spark, folder).error_log())
    return store.error_log()


def log_rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log's entries: one per rejected batch, with its rule, user, host and number of details."""
    store = new_store(spark, "batch-log")
    store.log_rejections(_batch_checks(spark, folder).error_log())
    return store.entries()


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).wide_values()


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).not_empty()


def check_single_entity(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).single_entity()


def check_single_period(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).single_period()


def check_known_entity(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).known_entity()


def check_closed_period(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).closed_period()


def check_unique_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).unique_statements()


def check_headers_have_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).headers_have_lines()


def check_sender_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).sender_accounts()


def check_recipient_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).recipient_accounts()


def check_unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).unreadable_values()


def check_client_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return _batch_checks(spark, folder).client_address()


# ---- normalisation -------------------------------------------------------------------


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct staged line's amount text with its parsed money value."""
    lines = Inputs(spark, folder).stmt_lines.dropDuplicates(["batch_id", "row_no"])
    return lines.select("batch_id", "row_no", F.col("amount").alias("value"), amount("amount").alias("amount"))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged header and line date text with its parsed date."""
    inputs = Inputs(spark, folder)
    headers = inputs.stmt_headers.dropDuplicates(["batch_id", "row_no"])
    lines = inputs.stmt_lines.dropDuplicates(["batch_id", "row_no"])
    cells = headers.select(
        "batch_id",
        F.lit("headers").alias("file"),
        "row_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in HEADER_DATES]))
        .alias("c"),
    ).unionByName(
        lines.select(
            "batch_id",
            F.lit("lines").alias("file"),
            "row_no",
            F.struct(F.lit("op_date").alias("column_name"), F.col("op_date").alias("value")).alias("c"),
        )
    )
    return cells.select(
        "batch_id", "file", "row_no", F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value"),
        date("c.value").alias("parsed"),
    )


# ---- ledger load --------------------------------------------------------------------------


def add_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The clients that a load adds; they are appended to a stored copy of the register."""
    plan = _plan(spark, folder)
    store = new_store(spark, "client-register")
    store.append_clients(plan.client_register)
    store.append_clients(plan.new_clients)
    return plan.add_clients()


def resolve_clients(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct staged header, the greatest matching client ID of the register."""
    inputs = Inputs(spark, folder)
    headers = staged_headers(inputs.stmt_headers)
    return LedgerPlan.resolve(headers, inputs.client_register).select("batch_id", "row_no", "client_id")


def build_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).build_statements()


def replaced_months(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).replaced_months()


def orphan_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).orphan_lines()


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).load_report()


def ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger a load of the folder's deliveries produces, without writing it."""
    return _plan(spark, folder).ledger()


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The balances table, rewritten with each company's closing balance after the load."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "balances")
    store.write_balances(_closing_balances(inputs.opening_balances, LedgerPlan.from_inputs(inputs).ledger()))
    return store.balances()


def period_balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return period_rollforward(inputs.opening_balances, LedgerPlan.from_inputs(inputs).ledger())


def assign_ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    lines = _plan(spark, folder).ledger().select("batch_id", "row_no", "entity_id", "period", "statement_no")
    return ledger_keys(lines).select("batch_id", "row_no", "statement_id", "line_id")


def duplicate_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["entity_id", "period", "statement_no", "op_date", "amount", "currency", "description",
            "sender_code", "recipient_code"]
    plan = _plan(spark, folder)
    # Copies share a statement, so they meet in one task without another shuffle.
    lines = in_tasks(plan.ledger(), plan.checks.line_tasks, "entity_id", "period", "statement_no")
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter("copies >= 2")


# ---- dictionaries -------------------------------------------------------------------------


def seed_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """The companies, accounts and client addresses of a new ledger, set up from the folder's rows."""
    return seed_stored_dictionaries(Inputs(spark, folder), scratch_path(spark, "dictionaries"))


def seed_stored_dictionaries(inputs: Inputs, root: str) -> DataFrame:
    """Seed the dictionaries stored under ``root`` and list their entries.

    Companies are taken only while there are none, all at once; accounts and
    addresses whenever their keys are new. Stored rows never change.
    """
    listed = []
    for name, seeds, key_column, value in (
        ("companies", inputs.firms, "entity_id", F.col("name")),
        ("accounts", inputs.bank_accounts, "account_code", F.col("account_no")),
        ("addresses", inputs.client_addresses, "client_tax_id", client_address("city", "street")),
    ):
        stored = Dictionary(inputs.spark, f"{root}/{name}", key_column, seeds.schema)
        stored.seed(seeds, only_if_empty=name == "companies")
        listed.append(stored.rows().select(F.lit(name).alias("dictionary"), F.col(key_column).alias("entry_key"), value.alias("value")))
    return reduce(DataFrame.unionByName, listed)


# ---- text built from the dictionaries ----------------------------------------------------


def client_address_text(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).client_addresses.select(
        "client_tax_id", client_address("city", "street").alias("address")
    )


def entity_address_text(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).firms.select(
        "entity_id", entity_address("postcode", "town", "street", "house_no", "flat_no").alias("address")
    )


def normalize_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).firms.select("entity_id", "tax_id", tax_id_without_prefix("tax_id").alias("nip"))


def sanitize_text(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).firms.select("entity_id", clean_text("name").alias("clean_name"))


def format_line_values(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).ledger().select(
        "batch_id", "row_no", amount_text("amount").alias("amount_text"), date_text("op_date").alias("date_text")
    )


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    periods = inputs.stmt_headers.select("period").unionByName(inputs.filing_requests.select("period")).distinct()
    return periods.select("period", period_first_day("period").alias("first_day"),
                          period_last_day("period").alias("last_day"))


# ---- balances --------------------------------------------------------------------------------


def seed_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The balances table, written back with a zero row added for each company lacking one."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "balances")
    store.write_balances(_seed_balances(inputs.firms, inputs.opening_balances))
    return store.balances()


def statement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement's lines against the bank's own balances, and its opening against the statement before."""
    return analytics.statement_reconciliation(_ledger(spark, folder), Inputs(spark, folder).booked_balances)


# ---- reports and filings ---------------------------------------------------------------------


def _reports(spark: SparkSession, folder: str) -> ReportPlan:
    inputs = Inputs(spark, folder)
    return ReportPlan(LedgerPlan.from_inputs(inputs), inputs.filing_requests)


def report_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).report_headers()


def report_details(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).report_details()


def filing_header(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).filing_header()


def filing_entity(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).filing_entity()


def filing_account(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).filing_account()


def filing_balances(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).filing_balances()


def filing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).filing_rows()


def filing_controls(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).filing_controls()


def filing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered XML fragments of every requested filing; concatenated per request they form the document."""
    return filing_fragments(_reports(spark, folder))


def filing_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested filing as an XML file of its own, read back from the files and checked."""
    return write_filing_files(spark, folder, scratch_path(spark, "filings"))


def write_filing_files(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """As ``filing_document_files``, in a folder that may hold the files of earlier runs."""
    filings.write_filings(filing_fragments(_reports(spark, folder)), path)
    return filings.check_filings(spark, path)


def filing_corrections_due(spark: SparkSession, folder: str) -> DataFrame:
    """Requested filings whose month was reloaded with other lines since, with what changed."""
    return filing_corrections(_plan(spark, folder), Inputs(spark, folder).filing_requests)


def classify_filing_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _reports(spark, folder).classify_requests()


def resolve_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return versions.resolve_report_versions(inputs.form_versions, inputs.filing_requests)


def run_report_version(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return versions.run_report_version(inputs.filing_requests, inputs.form_versions)


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(Inputs(spark, folder))


# ---- analyses ----------------------------------------------------------------------------------


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).ledger()


def monthly_turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_turnover_by_currency(_ledger(spark, folder))


def top_recipients_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_recipients_per_entity(_ledger(spark, folder))


def recipient_account_usage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.recipient_account_usage(_ledger(spark, folder), Inputs(spark, folder).bank_accounts)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return analytics.late_deliveries(inputs.deliveries, inputs.stmt_headers)


def entity_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.entity_month_gaps(_ledger(spark, folder))


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_name_variants(Inputs(spark, folder).stmt_headers)


def counterparty_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.counterparty_mismatch(_plan(spark, folder).lines)


def lines_outside_statement_dates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lines_outside_statement_dates(_ledger(spark, folder))


def batch_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return analytics.batch_outcome_summary(BatchChecks.from_inputs(inputs).outcomes(), inputs.deliveries)


def shared_sender_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.shared_sender_accounts(_ledger(spark, folder))


def yearly_debit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yearly_debit_rollup(_ledger(spark, folder))


def approx_distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_recipients(_ledger(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_amount_quantiles(_ledger(spark, folder))


def heavy_recipient_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heavy_recipient_accounts(_ledger(spark, folder))


def audit_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.audit_sample_lines(_ledger(spark, folder))


def forecast_entity_debits(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.forecast_entity_debits(_ledger(spark, folder))


def intercompany_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What the filing companies paid each other, net per month and currency."""
    return analytics.intercompany_balances(_ledger(spark, folder))


def flag_unusual_payments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.flag_unusual_payments(_ledger(spark, folder))


# ---- loads that write a ledger store -------------------------------------------------------


def new_store(spark: SparkSession, name: str = "ledger-store") -> LedgerStore:
    """A fresh, empty ledger store under the session's shared checkpoint folder."""
    return LedgerStore(spark, scratch_path(spark, name))


def post_statement_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's deliveries into a new ledger store and return its ledger lines."""
    store = new_store(spark)
    plan = plan_for_store(_plan(spark, folder), store)
    return load_batches(plan, store)


def rerun_statement_load(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Finish (or repeat) a load of the folder's deliveries into an existing store."""
    store = LedgerStore(spark, store_root)
    plan = plan_for_store(_plan(spark, folder), store)
    return load_batches(plan, store)


def ledger_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that each accepted delivery added to or removed from the ledger, published to a new stored feed."""
    feed = ChangeFeed(spark, scratch_path(spark, "change-feed"))
    feed.publish(_plan(spark, folder))
    return feed.changes()


# ---- delivered raw files ---------------------------------------------------------------------

_HEADER_STAGE_SCHEMA = (
    "batch_id bigint, row_no int, entity_id string, period string, statement_no string, date_from string, "
    "date_to string, issued_on string, client_name string, client_tax_id string, form_code string, "
    "office_code string, schema_version string, received_at timestamp_ntz"
)
_LINE_STAGE_SCHEMA = (
    "batch_id bigint, row_no int, line_no string, entity_id string, period string, statement_no string, "
    "op_date string, currency string, amount string, description string, sender_code string, "
    "recipient_code string, counterparty_name string, counterparty_tax_id string, received_at timestamp_ntz"
)


def stage_header_files(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows decoded and split from the delivered header files, as staged per batch."""
    return _stage(spark, folder, "headers", _HEADER_STAGE_SCHEMA).select("batch_id", "row_no", *files.HEADER_COLUMNS)


def stage_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Line rows decoded and split from the delivered line files, as staged per batch."""
    return _stage(spark, folder, "lines", _LINE_STAGE_SCHEMA).select("batch_id", "row_no", *files.LINE_COLUMNS)


def _stage(spark: SparkSession, folder: str, kind: str, schema: str) -> DataFrame:
    """Stages the files of one kind and logs the batches of those that cannot be read."""
    store = new_store(spark, "staging")
    rows, unreadable = files.parse_files(Inputs(spark, folder).raw_files, kind)
    files.stage_batches(rows, store.path(kind))
    store.log_rejections(
        unreadable.select(
            F.col("batch_id").alias("error_id"),
            "batch_id",
            F.lit("encoding").alias("rule"),
            F.concat("file_name", F.lit(": "), "reason").alias("detail"),
            F.lit(None).cast("string").alias("run_user"),
        )
    )
    return spark.read.schema(schema).parquet(store.path(kind))


def stage_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each delivered file: staged, rejected with its problem, or replaced by a newer one."""
    return FileStage(spark, scratch_path(spark, "file-stage")).stage(Inputs(spark, folder).raw_files)


def load_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, stage, validate and post the delivered raw files into a new ledger store."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "file-load")
    _stage_rows(inputs, store)
    return load_batches(plan_for_store(_staged_plan(inputs, store), store), store)


def _stage_rows(inputs: Inputs, store: LedgerStore) -> None:
    for kind in ("headers", "lines"):
        files.stage_batches(files.parse_files(inputs.raw_files, kind)[0], store.path(f"staging/{kind}"))


def _staged_plan(inputs: Inputs, store: LedgerStore) -> LedgerPlan:
    """The load of the rows staged in a store."""
    batches, rejections = files.raw_batches(inputs.raw_files)
    checks = BatchChecks(
        headers_raw=inputs.spark.read.schema(_HEADER_STAGE_SCHEMA).parquet(store.path("staging/headers")),
        lines_raw=inputs.spark.read.schema(_LINE_STAGE_SCHEMA).parquet(store.path("staging/lines")),
        batches=batches,
        firms=inputs.firms,
        bank_accounts=inputs.bank_accounts,
        client_addresses=inputs.client_addresses,
        rejections=materialize(rejections, "file-rejections"),
    )
    return LedgerPlan(checks, inputs.client_register, inputs.opening_balances)


def filings_from_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered raw files turned into a ledger and one XML filing for each of its company-months."""
    return file_delivered_statements(Inputs(spark, folder), scratch_path(spark, "delivered-filings"))


def file_delivered_statements(inputs: Inputs, root: str) -> DataFrame:
    """Stage, load and file the delivered files under ``root``; a run that was stopped goes on after its last finished stage.

    Returns each filing's company, month and number of statements, with the
    row count and debit total that its file prints. The last two are null for
    a file that does not parse or whose totals are not those of its rows.
    """
    spark = inputs.spark
    store = LedgerStore(spark, f"{root}/ledger-store")
    filing_path = f"{root}/filings"

    def load() -> None:
        load_batches(_staged_plan(inputs, store), store)

    def months() -> DataFrame:
        """The ledger's months, numbered in order, so that every run gives a filing the same number."""
        found = store.ledger().groupBy("entity_id", "period").agg(F.count_distinct(key("statement_no")).alias("statements"))
        return sequential_ids(found, ["entity_id", "period"], "request_id")

    def write() -> None:
        requests = months().select("request_id", "entity_id", "period", F.localtimestamp().alias("requested_at"), F.lit("xml").alias("output"))
        filings.write_filings(filing_fragments(ReportPlan(_staged_plan(inputs, store), requests)), filing_path)

    for name, stage in (("staged", lambda: _stage_rows(inputs, store)), ("loaded", load), ("written", write)):
        done = f"{root}/finished/{name}"
        if not path_exists(spark, f"{done}/_SUCCESS"):
            stage()
            spark.range(1).write.mode("overwrite").parquet(done)
    if store.ledger().isEmpty():
        return spark.createDataFrame([], "entity_id string, period string, statements bigint, row_count bigint, debits string")
    checked = filings.check_filings(spark, filing_path)
    return months().join(checked, "request_id", "left").select(
        "entity_id", "period", "statements", F.when(F.col("valid"), F.col("row_count")).alias("row_count"), F.when(F.col("valid"), F.col("debits")).alias("debits")
    )


def client_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_identity_groups(Inputs(spark, folder).client_register)


def payment_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_network_components(_ledger(spark, folder))
