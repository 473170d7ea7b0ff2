"""Posting accepted batches into the statement ledger.

The ledger is stored at line grain with the statement columns repeated, so
one company-month is one unit that is replaced whole. For every
``(entity, period)`` the accepted batch received last (then the greatest
batch ID) supplies the month; a statement missing from that batch disappears
from the month, and months no accepted batch touches are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import MONEY, amount, client_address, date, key
from ledgerflow.operators.ids import sequential_ids
from ledgerflow.plans.staging import STATEMENT_KEY, in_tasks, line_tasks, staged_lines
from ledgerflow.plans.validation import BatchChecks
from ledgerflow.session import materialize
from ledgerflow.sources.tables import Inputs

# Columns of a ledger line, in the order the ledger returns them.
LEDGER_COLUMNS = (
    "batch_id",
    "row_no",
    "entity_id",
    "period",
    "statement_no",
    "date_from",
    "date_to",
    "issued_on",
    "client_id",
    "client_name",
    "client_tax_id",
    "line_no",
    "op_date",
    "amount",
    "currency",
    "description",
    "sender_code",
    "recipient_code",
)


def account_lookup(bank_accounts: DataFrame) -> DataFrame:
    """One row per account key: the stored code and its account number."""
    return (
        bank_accounts.select(key("account_code").alias("code_key"), "account_code", "account_no")
        .groupBy("code_key")
        .agg(F.min(F.struct("account_code", "account_no")).alias("a"))
        .select("code_key", F.col("a.account_code").alias("account_code"), F.col("a.account_no").alias("account_no"))
    )


def entity_lookup(firms: DataFrame) -> DataFrame:
    """One row per company key with the company's stored code."""
    return firms.groupBy(key("entity_id").alias("e_key")).agg(F.min("entity_id").alias("entity_id"))


def address_lookup(client_addresses: DataFrame) -> DataFrame:
    """One row per client tax key with the client's one-line address."""
    return client_addresses.groupBy(key("client_tax_id").alias("t_key")).agg(
        F.min(client_address("city", "street")).alias("address")
    )


@dataclass
class LedgerPlan:
    """The ledger load over one set of staged rows and dictionaries."""

    checks: BatchChecks
    client_register: DataFrame
    opening_balances: DataFrame | None = None

    @classmethod
    def from_inputs(cls, inputs: Inputs, checks: BatchChecks | None = None) -> "LedgerPlan":
        return cls(
            checks=checks or BatchChecks.from_inputs(inputs),
            client_register=inputs.client_register,
            opening_balances=inputs.opening_balances,
        )

    # ---- which batches supply which months --------------------------------

    @cached_property
    def accepted_headers(self) -> DataFrame:
        return self.checks.headers.join(self.checks.accepted_batches(), "batch_id", "left_semi")

    @cached_property
    def batch_months(self) -> DataFrame:
        """Each accepted batch's single company and month, with its arrival time."""
        months = self.accepted_headers.groupBy("batch_id").agg(
            F.max("e_key").alias("e_key"), F.max("p_key").alias("p_key")
        )
        return months.join(self.checks.accepted_batches(), "batch_id")

    @cached_property
    def winners(self) -> DataFrame:
        """The batch that supplies each company-month, with the company's stored code."""
        latest = self.batch_months.groupBy("e_key", "p_key").agg(
            F.max(F.struct("received_at", "batch_id")).alias("w")
        )
        return latest.select("e_key", "p_key", F.col("w.batch_id").alias("batch_id")).join(
            entity_lookup(self.checks.firms), "e_key"
        )

    @cached_property
    def suppliers(self) -> DataFrame:
        """Every accepted batch as ``batch_months`` has it, with the company's stored code."""
        return self.batch_months.join(entity_lookup(self.checks.firms), "e_key")

    def replaced_months(self) -> DataFrame:
        """Accepted batches whose company-month a later accepted batch replaced."""
        earlier = (
            self.batch_months.join(self.winners.select("e_key", "p_key", F.col("batch_id").alias("winner_batch_id"),
                                                       "entity_id"), ["e_key", "p_key"])
            .filter(F.col("batch_id") != F.col("winner_batch_id"))
        )
        lines = self.checks.lines_having_header.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        statements = self.accepted_headers.select("batch_id", "s_key").distinct()
        dropped = (
            earlier.select("batch_id", "winner_batch_id")
            .join(statements, "batch_id")
            .join(
                statements.select(F.col("batch_id").alias("winner_batch_id"), "s_key"),
                ["winner_batch_id", "s_key"],
                "left_anti",
            )
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("statements_dropped"))
        )
        return (
            earlier.join(lines.select("batch_id", F.col("n").alias("lines_before")), "batch_id", "left")
            .join(lines.select(F.col("batch_id").alias("winner_batch_id"), F.col("n").alias("lines_after")),
                  "winner_batch_id", "left")
            .join(dropped, "batch_id", "left")
            .select(
                "batch_id",
                "entity_id",
                F.col("p_key").alias("period"),
                "winner_batch_id",
                F.coalesce("lines_before", F.lit(0)).cast("long").alias("lines_before"),
                F.coalesce("lines_after", F.lit(0)).cast("long").alias("lines_after"),
                F.coalesce("statements_dropped", F.lit(0)).cast("long").alias("statements_dropped"),
            )
        )

    # ---- clients ------------------------------------------------------------

    def register_keys(self) -> DataFrame:
        return self.client_register.select(
            "client_id", key("client_name").alias("n_key"), key("client_tax_id").alias("t_key")
        )

    @cached_property
    def new_clients(self) -> DataFrame:
        """Clients named by accepted batches that the register lacks.

        Keys are the name and tax ID upper-cased without trailing spaces; IDs
        continue after the register's greatest ID, in key order.
        """
        pairs = self.accepted_headers.groupBy("n_key", "t_key").agg(
            F.min("client_name").alias("client_name"), F.min("client_tax_id").alias("client_tax_id")
        )
        fresh = pairs.join(self.register_keys(), ["n_key", "t_key"], "left_anti").join(
            address_lookup(self.checks.client_addresses), "t_key"
        )
        top = self.client_register.agg(F.max("client_id")).first()[0] or 0
        return sequential_ids(fresh, ["n_key", "t_key"], "client_id", top + 1)

    def add_clients(self) -> DataFrame:
        """New clients as ``name_key, tax_id_key, address, client_id``."""
        return self.new_clients.select(
            F.col("n_key").alias("name_key"), F.col("t_key").alias("tax_id_key"), "address", "client_id"
        )

    def clients_after_load(self) -> DataFrame:
        """The client register with the new clients appended."""
        return self.client_register.select("client_id", "client_name", "address", "client_tax_id").unionByName(
            self.new_clients.select("client_id", "client_name", "address", "client_tax_id")
        )

    @staticmethod
    def resolve(headers: DataFrame, clients: DataFrame) -> DataFrame:
        """Headers with the greatest client ID whose name and tax ID match, or null."""
        best = clients.groupBy(key("client_name").alias("n_key"), key("client_tax_id").alias("t_key")).agg(
            F.max("client_id").alias("client_id")
        )
        return headers.join(best, ["n_key", "t_key"], "left")

    # ---- the ledger -----------------------------------------------------------

    def _headers_of(self, suppliers: DataFrame) -> DataFrame:
        """Header rows of the batches in ``suppliers(batch_id, entity_id)``, with the company's stored code."""
        return self.checks.headers.drop("entity_id").join(suppliers.select("batch_id", "entity_id"), "batch_id")

    @staticmethod
    def _typed(headers: DataFrame) -> DataFrame:
        return headers.select(
            *STATEMENT_KEY,
            "row_no",
            "entity_id",
            F.col("p_key").alias("period"),
            F.rtrim("statement_no").alias("statement_no"),
            date("date_from").alias("date_from"),
            date("date_to").alias("date_to"),
            date("issued_on").alias("issued_on"),
            "client_id",
            "client_name",
            "client_tax_id",
            "t_key",
        )

    @cached_property
    def statements(self) -> DataFrame:
        """Header rows of the winning batches, typed, with client and company."""
        return self._typed(self.resolve(self._headers_of(self.winners), self.clients_after_load()))

    @cached_property
    def lines(self) -> DataFrame:
        """Ledger lines with internal columns: account numbers and staged counterparty."""
        return self._lines_of(self.winners, self.statements)

    def lines_of_months(self, months: DataFrame) -> DataFrame:
        """As ``lines``, for the company-months in ``months(e_key, p_key)`` only; other batches are not read through."""
        suppliers = self.winners.join(months, ["e_key", "p_key"], "left_semi")
        return self._lines_of(suppliers, self._typed(self.resolve(self._headers_of(suppliers), self.clients_after_load())))

    def supplied_lines(self, suppliers: DataFrame) -> DataFrame:
        """The lines of accepted batches as the ledger holds or once held them, without client IDs.

        ``suppliers(batch_id, entity_id)`` may name batches that later ones replaced.
        """
        headers = self._headers_of(suppliers).withColumn("client_id", F.lit(None).cast("long"))
        return self._lines_of(suppliers, self._typed(headers)).select(*(c for c in LEDGER_COLUMNS if c != "client_id"))

    def _lines_of(self, suppliers: DataFrame, statements: DataFrame) -> DataFrame:
        # Rows of other batches are left out before the rest is shuffled.
        lines = staged_lines(self.checks.lines_raw.join(suppliers.select("batch_id"), "batch_id", "left_semi"), self.checks.line_tasks)
        st = statements.select(
            *STATEMENT_KEY,
            F.col("entity_id").alias("st_entity_id"),
            F.col("period").alias("st_period"),
            F.col("statement_no").alias("st_statement_no"),
            F.col("date_from").alias("st_date_from"),
            F.col("date_to").alias("st_date_to"),
            F.col("issued_on").alias("st_issued_on"),
            F.col("client_id").alias("st_client_id"),
            F.col("client_name").alias("st_client_name"),
            F.col("client_tax_id").alias("st_client_tax_id"),
        )
        joined = lines.join(st, STATEMENT_KEY)
        acct = account_lookup(self.checks.bank_accounts)
        sender = acct.select(
            F.col("code_key").alias("s_code_key"),
            F.col("account_code").alias("sender_stored"),
            F.col("account_no").alias("sender_account_no"),
        )
        recipient = acct.select(
            F.col("code_key").alias("r_code_key"),
            F.col("account_code").alias("recipient_stored"),
            F.col("account_no").alias("recipient_account_no"),
        )
        joined = (
            joined.withColumns({"s_code_key": key("sender_code"), "r_code_key": key("recipient_code")})
            .join(sender, "s_code_key", "left")
            .join(recipient, "r_code_key", "left")
        )
        return joined.select(
            "batch_id",
            "row_no",
            F.col("st_entity_id").alias("entity_id"),
            F.col("st_period").alias("period"),
            F.col("st_statement_no").alias("statement_no"),
            F.col("st_date_from").alias("date_from"),
            F.col("st_date_to").alias("date_to"),
            F.col("st_issued_on").alias("issued_on"),
            F.col("st_client_id").alias("client_id"),
            F.col("st_client_name").alias("client_name"),
            F.col("st_client_tax_id").alias("client_tax_id"),
            "line_no",
            date("op_date").alias("op_date"),
            amount("amount").alias("amount"),
            "currency",
            "description",
            F.coalesce("sender_stored", "sender_code").alias("sender_code"),
            F.coalesce("recipient_stored", "recipient_code").alias("recipient_code"),
            "sender_account_no",
            "recipient_account_no",
            "counterparty_tax_id",
        )

    def ledger(self) -> DataFrame:
        """The ledger lines, in the ledger's column order."""
        return self.lines.select(*LEDGER_COLUMNS)

    def build_statements(self) -> DataFrame:
        counts = self.lines.groupBy("batch_id", "entity_id", "period", "statement_no").agg(
            F.count(F.lit(1)).alias("line_count")
        )
        return self.statements.join(counts, ["batch_id", "entity_id", "period", "statement_no"], "left").select(
            "entity_id",
            "period",
            "statement_no",
            "batch_id",
            "row_no",
            "date_from",
            "date_to",
            "issued_on",
            "client_name",
            "client_tax_id",
            "client_id",
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        )

    def orphan_lines(self) -> DataFrame:
        """Staged lines of accepted batches whose statement key matches no header of their batch."""
        return (
            self.checks.lines.join(self.checks.accepted_batches(), "batch_id", "left_semi")
            .join(self.checks.headers.select(*STATEMENT_KEY), STATEMENT_KEY, "left_anti")
            .select("batch_id", "row_no", "entity_id", "period", "statement_no", "amount")
        )

    def load_report(self) -> DataFrame:
        outcomes = self.checks.outcomes()
        accepted = outcomes.filter(F.col("status") == "accepted").select("batch_id")
        statements = self.checks.headers.groupBy("batch_id").agg(F.count(F.lit(1)).alias("statements"))
        lines = self.checks.lines_having_header.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
        orphans = self.orphan_lines().groupBy("batch_id").agg(F.count(F.lit(1)).alias("orphan_lines"))
        replaced = self.replaced_months().select("batch_id", F.lit(True).alias("replaced"))
        counted = (
            accepted.join(statements, "batch_id", "left")
            .join(lines, "batch_id", "left")
            .join(orphans, "batch_id", "left")
            .join(replaced, "batch_id", "left")
        )
        return outcomes.join(counted, "batch_id", "left").select(
            "batch_id",
            "status",
            "rule",
            F.coalesce("statements", F.lit(0)).cast("long").alias("statements"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("orphan_lines", F.lit(0)).cast("long").alias("orphan_lines"),
            F.coalesce("replaced", F.lit(False)).alias("replaced"),
        )


# ---- balances --------------------------------------------------------------------


def closing_balances(opening_balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every balance row with closing = opening minus all loaded amounts of the company."""
    totals = ledger.groupBy(key("entity_id").alias("e_key")).agg(F.sum("amount").alias("total"))
    return (
        opening_balances.withColumn("e_key", key("entity_id"))
        .join(totals, "e_key", "left")
        .select(
            "entity_id",
            F.col("opening").cast(MONEY).alias("opening"),
            (F.col("opening") - F.coalesce("total", F.lit(0))).cast(MONEY).alias("closing"),
        )
    )


def seed_values(opening_balances: DataFrame) -> DataFrame:
    """Each company's single distinct non-null opening balance, null when ambiguous."""
    distinct = (
        opening_balances.filter(F.col("opening").isNotNull())
        .select(key("entity_id").alias("e_key"), "opening")
        .distinct()
    )
    return distinct.groupBy("e_key").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("opening")).alias("seed")
    )


def period_rollforward(opening_balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Opening, debits and closing of every loaded company-month.

    Months are aggregated first, so the window that accumulates earlier
    months per company runs over one row per month, not per line.
    """
    months = ledger.groupBy("entity_id", "period").agg(F.sum("amount").alias("debits"))
    earlier = Window.partitionBy("entity_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    rolled = months.withColumn("before", F.coalesce(F.sum("debits").over(earlier), F.lit(0)))
    return (
        rolled.withColumn("e_key", key("entity_id"))
        .join(seed_values(opening_balances), "e_key", "left")
        .select(
            "entity_id",
            "period",
            (F.col("seed") - F.col("before")).cast(MONEY).alias("opening"),
            F.col("debits").cast(MONEY).alias("debits"),
            (F.col("seed") - F.col("before") - F.col("debits")).cast(MONEY).alias("closing"),
        )
    )


def seed_balances(firms: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Balance rows plus a zero row for every company that has none."""
    zero = F.lit(0).cast(MONEY)
    seeds = (
        entity_lookup(firms)
        .join(opening_balances.select(key("entity_id").alias("e_key")), "e_key", "left_anti")
        .select("entity_id", zero.alias("opening"), zero.alias("closing"))
    )
    return opening_balances.select(
        "entity_id", F.col("opening").cast(MONEY).alias("opening"), F.col("closing").cast(MONEY).alias("closing")
    ).unionByName(seeds)


# ---- surrogate keys -----------------------------------------------------------------


def statement_keys(ledger: DataFrame) -> DataFrame:
    """``statement_id`` for every statement of the ledger, numbered in ``(entity_id, period, statement_no)`` order."""
    statement = ["entity_id", "period", "statement_no"]
    return sequential_ids(ledger.select(*statement).distinct(), statement, "statement_id")


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Ledger lines with ``statement_id`` and ``line_id``.

    Statements are numbered in ``(entity_id, period, statement_no)`` order
    and lines in ``(statement_id, row_no, batch_id)`` order, independent of
    partitioning.
    """
    statement = ["entity_id", "period", "statement_no"]
    ledger = materialize(ledger, "ledger-lines")
    with_statement = in_tasks(ledger, line_tasks(ledger), *statement).join(statement_keys(ledger), statement)
    return sequential_ids(with_statement, ["statement_id", "row_no", "batch_id"], "line_id")
