"""Statement reports and filing sections for many filing requests at once.

A request names a company and a month. Reports join the ledger lines of that
company-month to the dictionaries; every request is answered in the same job,
so the ledger is scanned once however many filings are requested.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import (
    amount_text,
    clean_text,
    date_text,
    entity_address,
    key,
    money_text,
    output_kind,
    period_first_day,
    period_is_valid,
    period_last_day,
    tax_id_without_prefix,
)
from ledgerflow.operators.ids import ordinals_within
from ledgerflow.plans.ledger import LedgerPlan, closing_balances, entity_lookup, statement_keys
from ledgerflow.session import materialize

# Fixed values of the filing header: form, schema, system code, variant,
# purpose and the default currency.
FORM_CODE = "JPK_WB"
SCHEMA_VERSION = "1-0"
SYSTEM_CODE = "JPK_WB (3)"
FORM_VARIANT = "3"
FILING_PURPOSE = "1"
DEFAULT_CURRENCY = "PLN"

SCOPES = ("period", "reference")


def requests_frame(filing_requests: DataFrame, firms: DataFrame) -> DataFrame:
    """Filing requests with matching keys, kind and the company's stored code."""
    firms_keyed = entity_lookup(firms).withColumnRenamed("entity_id", "firm_entity_id")
    return (
        filing_requests.withColumns(
            {"e_key": key("entity_id"), "p_key": key("period"), "kind": output_kind("output")}
        )
        .join(firms_keyed, "e_key", "left")
        .withColumn("entity_known", F.col("firm_entity_id").isNotNull())
    )


@dataclass
class ReportPlan:
    """Reports over the ledger a load produces, for a table of filing requests."""

    ledger_plan: LedgerPlan
    filing_requests: DataFrame

    @cached_property
    def firms(self) -> DataFrame:
        return self.ledger_plan.checks.firms

    @cached_property
    def requests(self) -> DataFrame:
        return requests_frame(self.filing_requests, self.firms)

    @cached_property
    def filings(self) -> DataFrame:
        """The requests that ask for the filing itself, not for a report."""
        return self.requests.filter(F.col("kind") == "filing")

    @cached_property
    def lines(self) -> DataFrame:
        """Ledger lines of the requested months, with matching keys and the register's client name and address.

        Every report and the rows of filings read these lines, so they are
        written once to the checkpoint folder.
        """
        clients = self.ledger_plan.clients_after_load().select(
            "client_id",
            F.col("client_name").alias("reg_client_name"),
            F.col("address").alias("reg_client_address"),
        )
        lines = self.ledger_plan.lines_of_months(self.requests.filter("entity_known")).join(clients, "client_id", "left")
        return materialize(lines, "report-lines").withColumns(
            {"e_key": key("entity_id"), "p_key": F.col("period")}
        )

    @cached_property
    def months(self) -> DataFrame:
        """One row per company-month of the whole ledger: all that totals, balances and accounts need of it."""
        totals = self.ledger_plan.lines.groupBy("entity_id", "period").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("amount").alias("month_total"),
            F.sum(F.col("amount").cast("decimal(19,2)")).alias("printed_total"),
            F.max("sender_account_no").alias("account_period"),
        )
        return materialize(totals, "ledger-months").withColumns({"e_key": key("entity_id"), "p_key": F.col("period")})

    def request_lines(self, kind: str) -> DataFrame:
        """One row per request of one kind and ledger line of its company-month."""
        req = self.requests.filter(F.col("entity_known") & (F.col("kind") == kind))
        return req.select("request_id", "e_key", "p_key").join(self.lines, ["e_key", "p_key"])

    # ---- tabular reports -------------------------------------------------------

    def report_headers(self) -> DataFrame:
        firms = self.firms.select(
            key("entity_id").alias("e_key"),
            F.col("name").alias("seler_name"),
            entity_address("postcode", "town", "street", "house_no", "flat_no").alias("seler_addr"),
        )
        return (
            self.request_lines("headers")
            .join(firms, "e_key", "left")
            .select(
                "request_id",
                F.col("entity_id").alias("src"),
                date_text("issued_on").alias("bank_sta"),
                F.col("statement_no").alias("bank_no"),
                F.col("reg_client_name").alias("cust_name"),
                F.col("reg_client_address").alias("cust_addr"),
                "seler_name",
                "seler_addr",
                F.col("sender_account_no").alias("IBAN_no"),
                F.lit("").alias("seler_reason"),
                F.lit("WB").alias("bank_type"),
                F.lit("").alias("corr_reason"),
                F.lit("").alias("corr_no"),
                F.lit("").alias("corr_period"),
            )
            .orderBy("request_id", "bank_no")
        )

    def report_details(self) -> DataFrame:
        return (
            self.request_lines("details")
            .join(statement_keys(self.ledger_plan.statements), ["entity_id", "period", "statement_no"])
            .select(
                "request_id",
                "batch_id",
                "row_no",
                F.col("statement_id").alias("wb_id"),
                F.col("statement_no").alias("wb_no"),
                F.col("recipient_account_no").alias("klient_IBAN"),
                F.col("description").alias("item_desc"),
                "currency",
                date_text("op_date").alias("date_operation"),
                amount_text("amount").alias("value"),
                F.col("reg_client_name").alias("kli_name"),
            )
            .orderBy("request_id", "wb_no", "batch_id", "row_no")
        )

    # ---- filing sections --------------------------------------------------------

    def filing_header(self) -> DataFrame:
        firms = self.firms.select(key("entity_id").alias("e_key"), "office_code").dropDuplicates(["e_key"])
        return (
            self.filings.filter(F.col("entity_known"))
            .join(firms, "e_key")
            .select(
                "request_id",
                F.lit(FORM_CODE).alias("form_code"),
                F.lit(SCHEMA_VERSION).alias("schema_version"),
                F.lit(SYSTEM_CODE).alias("system_code"),
                F.lit(FORM_VARIANT).alias("variant"),
                F.lit(FILING_PURPOSE).alias("purpose"),
                F.date_format("requested_at", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("created_at"),
                date_text(period_first_day("period")).alias("date_from"),
                date_text(period_last_day("period")).alias("date_to"),
                F.lit(DEFAULT_CURRENCY).alias("currency"),
                "office_code",
            )
        )

    def filing_entity(self) -> DataFrame:
        cols = ["country_code", "province", "county", "municipality", "street", "house_no", "flat_no", "town",
                "postcode"]
        firms = self.firms.select(
            key("entity_id").alias("e_key"),
            tax_id_without_prefix("tax_id").alias("nip"),
            clean_text("name").alias("full_name"),
            *cols,
        ).dropDuplicates(["e_key"])
        return self.filings.filter(F.col("entity_known")).join(firms, "e_key").select(
            "request_id", "nip", "full_name", *cols
        )

    def filing_account(self) -> DataFrame:
        overall = self.months.agg(F.max("account_period")).first()[0]
        return self.filings.join(self.months.select("e_key", "p_key", "account_period"), ["e_key", "p_key"], "left").select(
            "request_id",
            F.lit(overall).cast("string").alias("account_reference"),
            "account_period",
        )

    def balances(self) -> DataFrame:
        """Stored whole-history balances after the load, one row per balance row."""
        return closing_balances(self.ledger_plan.opening_balances, self.months.withColumnRenamed("month_total", "amount"))

    def filing_balances(self) -> DataFrame:
        bal = self.balances().withColumn("e_key", key("entity_id"))
        return self.filings.select("request_id", "e_key").join(bal, "e_key").select(
            "request_id",
            money_text("opening").alias("opening_text"),
            money_text("closing").alias("closing_text"),
        )

    def filing_rows(self) -> DataFrame:
        """Transaction rows of every request, numbered in filing order."""
        line_number = F.when(F.col("line_no").rlike("^[0-9]+\\z"), F.col("line_no").try_cast("decimal(38,0)"))
        rows = self.request_lines("filing").withColumns({"_line_num": line_number, "_non_numeric": line_number.isNull()})
        ordered = ordinals_within(
            rows, ["request_id"], ["statement_no", "_non_numeric", "_line_num", "row_no", "batch_id"], "ordinal"
        )
        return ordered.select(
            "request_id",
            "batch_id",
            "row_no",
            "ordinal",
            F.col("statement_no").alias("row_label"),
            date_text("op_date").alias("op_date_text"),
            F.col("reg_client_name").alias("client_name"),
            "description",
            amount_text("amount").alias("amount_text"),
            F.col("recipient_account_no").alias("account_no"),
        )

    def filing_controls(self) -> DataFrame:
        return self.control_totals().drop("debits_printed")

    def control_totals(self) -> DataFrame:
        """The control totals, and ``debits_printed``: the sum of the month's amounts as its rows print them."""
        per_month = self.months.drop("entity_id", "period")
        per_entity = self.months.groupBy("e_key").agg(F.sum("month_total").alias("entity_total"))

        def text(c: str):
            return F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").cast("string")

        return (
            self.filings.join(per_month, ["e_key", "p_key"], "left")
            .join(per_entity, "e_key", "left")
            .select(
                "request_id",
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                text("entity_total").alias("debits_reference"),
                text("month_total").alias("debits_period"),
                F.lit("0").alias("credits"),
                text("printed_total").alias("debits_printed"),
            )
        )

    def classify_requests(self) -> DataFrame:
        counts = self.months.select("e_key", "p_key", F.col("row_count").alias("ledger_lines"))
        earlier = (
            Window.partitionBy("e_key", "p_key", "kind")
            .orderBy("requested_at", "request_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.requests.join(counts, ["e_key", "p_key"], "left")
            .select(
                "request_id",
                "kind",
                "entity_known",
                period_is_valid("period").alias("period_valid"),
                F.coalesce("ledger_lines", F.lit(0)).cast("long").alias("ledger_lines"),
                F.min("request_id").over(earlier).alias("repeat_of"),
            )
        )
