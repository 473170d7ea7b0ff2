"""Ordered load rules for delivered batches.

A batch is one header file with its line file. Every rule is evaluated once,
as a set-based job over all batches, and yields ``(batch_id, detail)`` rows;
a batch is rejected under the first rule, in ``RULES`` order, that yields a
row for it. Every join and grouping between staged rows includes
``batch_id``, so batches never influence each other.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import amount, date, key
from ledgerflow.plans.staging import (
    HEADER_DATES,
    HEADER_WIDTHS,
    LINE_WIDTHS,
    STATEMENT_KEY,
    by_statement,
    line_tasks,
    staged_headers,
    staged_lines,
    with_statement_keys,
)
from ledgerflow.session import empty_frame, materialize
from ledgerflow.sources.tables import Inputs

# Rules in the order a batch is judged; the first failing one is logged.
RULES = (
    "width",
    "not_empty",
    "single_entity",
    "single_period",
    "known_entity",
    "closed_period",
    "unique_statements",
    "headers_have_lines",
    "sender_accounts",
    "recipient_accounts",
    "unparsable",
    "client_address",
)

# Rule that rejects a raw delivery whose files cannot be decoded or split.
ENCODING_RULE = "encoding"

# Detail logged for a batch whose header file has no rows.
EMPTY_HEADER_DETAIL = "0 wierszy w tmp_wb_na"

DETAIL_SCHEMA = "batch_id bigint, rule string, rule_order int, detail string"

DEFAULT_AS_OF = _dt.date(2027, 1, 10)


def open_month(as_of: _dt.date) -> str:
    """The first month that has not ended on ``as_of``, as ``yyyyMM``."""
    return f"{as_of.year:04d}{as_of.month:02d}"


def _wide_values(df: DataFrame, widths: dict[str, int], file: str) -> DataFrame:
    too_long = reduce(lambda a, b: a | b, [F.length(c) > w for c, w in widths.items()])
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"), F.lit(w).alias("width"))
            for c, w in widths.items()
        ]
    )
    return (
        df.filter(too_long)
        .select("batch_id", "row_no", F.explode(F.filter(cells, lambda s: s["length"] > s["width"])).alias("c"))
        .select(
            "batch_id",
            F.lit(file).alias("file"),
            "row_no",
            F.col("c.column_name").alias("column_name"),
            F.col("c.length").cast("int").alias("length"),
        )
    )


def _unreadable(df: DataFrame, columns: dict[str, Column], file: str) -> DataFrame:
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), parsed.isNull().alias("bad"))
            for name, parsed in columns.items()
        ]
    )
    any_bad = reduce(lambda a, b: a | b, [p.isNull() for p in columns.values()])
    return (
        df.filter(any_bad)
        .select("batch_id", "row_no", F.explode(F.filter(cells, lambda s: s["bad"])).alias("c"))
        .select(
            "batch_id",
            F.lit(file).alias("file"),
            "row_no",
            F.col("c.column_name").alias("column_name"),
            F.col("c.value").alias("value"),
        )
    )


def _cell_detail(df: DataFrame) -> DataFrame:
    return df.select(
        "batch_id",
        F.concat(F.col("file"), F.lit("."), F.col("column_name"), F.lit(":"), F.col("row_no").cast("string")).alias(
            "detail"
        ),
    ).distinct()


@dataclass
class BatchChecks:
    """All load rules over one set of staged rows and dictionaries.

    ``batches`` lists every delivered batch with ``batch_id``, ``received_at``
    and ``loaded_by``; extra ``rejections`` (``batch_id``, ``rule``,
    ``detail``) rank before every other rule.
    """

    headers_raw: DataFrame
    lines_raw: DataFrame
    batches: DataFrame
    firms: DataFrame
    bank_accounts: DataFrame
    client_addresses: DataFrame
    as_of: _dt.date = DEFAULT_AS_OF
    rejections: DataFrame | None = None

    @classmethod
    def from_inputs(cls, inputs: Inputs, as_of: _dt.date = DEFAULT_AS_OF) -> "BatchChecks":
        return cls(
            headers_raw=inputs.stmt_headers,
            lines_raw=inputs.stmt_lines,
            batches=inputs.deliveries.select("batch_id", "received_at", "loaded_by"),
            firms=inputs.firms,
            bank_accounts=inputs.bank_accounts,
            client_addresses=inputs.client_addresses,
            as_of=as_of,
        )

    @cached_property
    def headers(self) -> DataFrame:
        return staged_headers(self.headers_raw)

    @cached_property
    def line_tasks(self) -> int | None:
        return line_tasks(self.lines_raw)

    @cached_property
    def lines(self) -> DataFrame:
        return staged_lines(self.lines_raw, self.line_tasks)

    @cached_property
    def statement_keys_with_lines(self) -> DataFrame:
        return self.lines.select(*STATEMENT_KEY).distinct()

    @cached_property
    def lines_having_header(self) -> DataFrame:
        return self.lines.join(self.headers.select(*STATEMENT_KEY), STATEMENT_KEY, "left_semi")

    # ---- checks that list offending values -------------------------------

    def wide_values(self) -> DataFrame:
        """Staged values longer than their column's width."""
        return _wide_values(self.headers, HEADER_WIDTHS, "headers").unionByName(
            _wide_values(self.lines, LINE_WIDTHS, "lines")
        )

    def not_empty(self) -> DataFrame:
        return self.batches.select("batch_id").join(
            self.headers.select("batch_id"), "batch_id", "left_anti"
        ).select("batch_id", F.lit(EMPTY_HEADER_DETAIL).alias("detail"))

    def _more_than_one(self, key_col: str) -> DataFrame:
        values = self.headers.select("batch_id", F.col(key_col).alias("detail")).distinct()
        many = values.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        return values.join(many.select("batch_id"), "batch_id", "left_semi")

    def single_entity(self) -> DataFrame:
        return self._more_than_one("e_key")

    def single_period(self) -> DataFrame:
        return self._more_than_one("p_key")

    def known_entity(self) -> DataFrame:
        greatest = self.headers.groupBy("batch_id").agg(F.max("e_key").alias("detail"))
        known = self.firms.select(key("entity_id").alias("detail"))
        return greatest.join(known, "detail", "left_anti").select("batch_id", "detail")

    def closed_period(self) -> DataFrame:
        return (
            self.headers.filter(F.col("p_key") >= F.lit(open_month(self.as_of)))
            .select("batch_id", F.col("p_key").alias("detail"))
            .distinct()
        )

    def unique_statements(self) -> DataFrame:
        counts = self.headers.groupBy("batch_id", "s_key").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
        return (
            self.headers.join(counts, ["batch_id", "s_key"])
            .select(
                "batch_id",
                F.concat(
                    F.lit("Podm:"), F.col("e_key"), F.lit(" / NUM:"), F.col("s_key"), F.lit(" / MIES:"),
                    F.col("p_key"), F.lit("  / Ile razy:"), F.col("n").cast("string"),
                ).alias("detail"),
            )
            .distinct()
        )

    def headers_have_lines(self) -> DataFrame:
        return (
            self.headers.join(self.statement_keys_with_lines, STATEMENT_KEY, "left_anti")
            .select(
                "batch_id",
                F.concat(
                    F.lit("Podm:"), F.col("e_key"), F.lit(" / NUM:"), F.col("s_key"), F.lit(" / MIES:"), F.col("p_key")
                ).alias("detail"),
            )
            .distinct()
        )

    def _unknown_codes(self, code_col: str) -> DataFrame:
        codes = self.lines.select("batch_id", key(code_col).alias("detail")).distinct()
        known = self.bank_accounts.select(key("account_code").alias("detail")).filter(F.col("detail") != "")
        return codes.join(known, "detail", "left_anti").select("batch_id", "detail")

    def sender_accounts(self) -> DataFrame:
        return self._unknown_codes("sender_code")

    def recipient_accounts(self) -> DataFrame:
        return self._unknown_codes("recipient_code")

    def unreadable_values(self) -> DataFrame:
        """Header dates, and dates and amounts of lines having a header, that do not parse."""
        h = _unreadable(self.headers, {c: date(c) for c in HEADER_DATES}, "headers")
        ln = _unreadable(
            self.lines_having_header, {"op_date": date("op_date"), "amount": amount("amount")}, "lines"
        )
        return h.unionByName(ln)

    def client_address(self) -> DataFrame:
        known = self.client_addresses.select(key("client_tax_id").alias("detail"))
        return (
            self.headers.select("batch_id", F.col("t_key").alias("detail"))
            .distinct()
            .join(known, "detail", "left_anti")
            .select("batch_id", "detail")
        )

    # ---- batch outcome -----------------------------------------------------

    def rule_details(self, rules: Collection[str] = RULES) -> DataFrame:
        """``(batch_id, rule, rule_order, detail)`` for every failing rule among ``rules``."""
        parts = {
            "width": lambda: _cell_detail(self.wide_values()),
            "not_empty": self.not_empty,
            "single_entity": self.single_entity,
            "single_period": self.single_period,
            "known_entity": self.known_entity,
            "closed_period": self.closed_period,
            "unique_statements": self.unique_statements,
            "headers_have_lines": self.headers_have_lines,
            "sender_accounts": self.sender_accounts,
            "recipient_accounts": self.recipient_accounts,
            "unparsable": lambda: _cell_detail(self.unreadable_values()),
            "client_address": self.client_address,
        }
        frames = [
            details().select("batch_id", F.lit(rule).alias("rule"), F.lit(order + 1).alias("rule_order"), "detail")
            for order, (rule, details) in enumerate(parts.items())
            if rule in rules
        ]
        if self.rejections is not None:
            frames.insert(
                0, self.rejections.select("batch_id", "rule", F.lit(0).alias("rule_order"), "detail")
            )
        return reduce(DataFrame.unionByName, frames) if frames else empty_frame(self.batches.sparkSession, DETAIL_SCHEMA)

    def line_facts(self) -> DataFrame:
        """All that the rules ask of lines, for each statement and pair of account codes.

        Lines are judged where they are read. Only keys and verdicts are
        brought together by statement, where copies are dropped and the rest
        is summed up: one scan and one narrow shuffle of the lines.
        """
        too_wide = reduce(lambda a, b: a | b, [F.length(c) > w for c, w in LINE_WIDTHS.items()])
        unreadable = date("op_date").isNull() | amount("amount").isNull()
        judged = with_statement_keys(self.lines_raw).select(
            *STATEMENT_KEY,
            "row_no",
            key("sender_code").alias("sender"),
            key("recipient_code").alias("recipient"),
            too_wide.alias("wide"),
            unreadable.alias("bad"),
        )
        return (
            by_statement(judged, self.line_tasks)
            .dropDuplicates([*STATEMENT_KEY, "row_no"])
            .groupBy(*STATEMENT_KEY, "sender", "recipient")
            .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("wide").cast("int")).alias("wide"), F.max(F.col("bad").cast("int")).alias("bad"))
        )

    @cached_property
    def batch_flags(self) -> DataFrame:
        """One row per delivered batch with a flag per rule and distinct row counts.

        Every rule on lines reads ``line_facts``, which is written once, and
        the joins between headers and lines run on distinct statement keys.
        """
        h = self.headers
        wide_h = reduce(lambda a, b: a | b, [F.length(c) > w for c, w in HEADER_WIDTHS.items()])
        bad_h = reduce(lambda a, b: a | b, [date(c).isNull() for c in HEADER_DATES])
        closed = F.col("p_key") >= F.lit(open_month(self.as_of))
        heads = h.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("header_rows"),
            (F.min("e_key") != F.max("e_key")).alias("many_entities"),
            (F.min("p_key") != F.max("p_key")).alias("many_periods"),
            F.max("e_key").alias("max_entity"),
            F.max(closed.cast("int")).alias("closed"),
            F.max(wide_h.cast("int")).alias("wide_h"),
            F.max(bad_h.cast("int")).alias("bad_h"),
        )
        known = self.firms.select(key("entity_id").alias("max_entity")).distinct()
        unknown_entity = heads.select("batch_id", "max_entity").join(known, "max_entity", "left_anti").select(
            "batch_id", F.lit(1).alias("unknown_entity")
        )

        ln = materialize(self.line_facts(), "line-facts")
        lines = ln.groupBy("batch_id").agg(F.sum("rows").alias("line_rows"), F.max("wide").alias("wide_l"))
        line_keys = ln.groupBy(*STATEMENT_KEY).agg(F.max("bad").alias("bad"))
        # A repeated statement number shows as a repeated statement key once
        # the batch is known to hold one company and one month, which the
        # earlier rules establish.
        head_keys = h.groupBy(*STATEMENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
        repeated = (
            head_keys.filter(F.col("copies") >= 2).select("batch_id").distinct().withColumn("repeated", F.lit(1))
        )
        missing_lines = (
            head_keys.select(*STATEMENT_KEY).join(line_keys, STATEMENT_KEY, "left_anti")
            .select("batch_id").distinct().withColumn("missing_lines", F.lit(1))
        )
        bad_lines = (
            line_keys.filter(F.col("bad") == 1)
            .join(head_keys.select(*STATEMENT_KEY), STATEMENT_KEY, "left_semi")
            .select("batch_id").distinct().withColumn("bad_l", F.lit(1))
        )
        codes = ln.select("batch_id", F.col("sender").alias("code"), F.lit(1).alias("role")).unionByName(
            ln.select("batch_id", F.col("recipient").alias("code"), F.lit(2).alias("role"))
        ).distinct()
        accounts = self.bank_accounts.select(key("account_code").alias("code")).filter(F.col("code") != "")
        unknown_codes = (
            codes.join(accounts.distinct(), "code", "left_anti")
            .groupBy("batch_id")
            .agg(
                F.max((F.col("role") == 1).cast("int")).alias("unknown_sender"),
                F.max((F.col("role") == 2).cast("int")).alias("unknown_recipient"),
            )
        )
        addresses = self.client_addresses.select(key("client_tax_id").alias("t_key")).distinct()
        no_address = (
            h.select("batch_id", "t_key").distinct().join(addresses, "t_key", "left_anti")
            .select("batch_id").distinct().withColumn("no_address", F.lit(1))
        )
        flags = self.batches.select("batch_id")
        for part in (heads, unknown_entity, repeated, lines, missing_lines, bad_lines, unknown_codes, no_address):
            flags = flags.join(part, "batch_id", "left")
        if self.rejections is not None:
            pre = self.rejections.groupBy("batch_id").agg(F.first("rule").alias("pre_rule"))
            flags = flags.join(pre, "batch_id", "left")
        else:
            flags = flags.withColumn("pre_rule", F.lit(None).cast("string"))

        def on(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0)) == 1

        rule = (
            F.when(F.col("pre_rule").isNotNull(), F.col("pre_rule"))
            .when(on("wide_h") | on("wide_l"), "width")
            .when(F.col("header_rows").isNull(), "not_empty")
            .when(F.coalesce("many_entities", F.lit(False)), "single_entity")
            .when(F.coalesce("many_periods", F.lit(False)), "single_period")
            .when(on("unknown_entity"), "known_entity")
            .when(on("closed"), "closed_period")
            .when(on("repeated"), "unique_statements")
            .when(on("missing_lines"), "headers_have_lines")
            .when(on("unknown_sender"), "sender_accounts")
            .when(on("unknown_recipient"), "recipient_accounts")
            .when(on("bad_h") | on("bad_l"), "unparsable")
            .when(on("no_address"), "client_address")
        )
        return flags.select(
            "batch_id",
            rule.alias("rule"),
            F.coalesce("header_rows", F.lit(0)).cast("long").alias("header_rows"),
            F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
        )

    @cached_property
    def outcome_table(self) -> DataFrame:
        """Per-batch outcomes, written once to the shared checkpoint folder.

        It holds one small row per batch and feeds every later step of a
        load, so materialising it keeps their plans short and lets a retried
        task read the outcome instead of re-running all rules.
        """
        return materialize(self.batch_flags, "batch-outcomes")

    @cached_property
    def first_failures(self) -> DataFrame:
        """The first failing rule of each rejected batch."""
        order = F.create_map(*[x for i, r in enumerate((ENCODING_RULE, *RULES)) for x in (F.lit(r), F.lit(i))])
        return self.outcome_table.filter(F.col("rule").isNotNull()).select(
            "batch_id", order[F.col("rule")].alias("rule_order"), "rule"
        )

    def outcomes(self) -> DataFrame:
        """One row per batch: status, first failing rule and distinct staged row counts."""
        return self.outcome_table.select(
            "batch_id",
            F.when(F.col("rule").isNull(), "accepted").otherwise("rejected").alias("status"),
            "rule",
            "header_rows",
            "line_rows",
        )

    def accepted_batches(self) -> DataFrame:
        """Accepted batches with their arrival time."""
        accepted = self.outcome_table.filter(F.col("rule").isNull()).select("batch_id")
        return self.batches.select("batch_id", "received_at").join(accepted, "batch_id", "left_semi")

    def error_log(self) -> DataFrame:
        """One row per rejected batch and distinct detail of its first failing rule.

        The batch ID doubles as the error ID: it is equal within a batch,
        distinct between batches and the same when a load is repeated, so an
        append that skips already-logged batches never logs a batch twice.
        Details are looked for among the rows of rejected batches only, and
        under the rules that rejected one.
        """
        failed = self.first_failures.select("batch_id")
        rules = {row[0] for row in self.first_failures.select("rule").distinct().collect()}
        rejected = replace(
            self,
            headers_raw=materialize(self.headers_raw.join(failed, "batch_id", "left_semi"), "rejected-headers"),
            lines_raw=materialize(self.lines_raw.join(failed, "batch_id", "left_semi"), "rejected-lines"),
            batches=self.batches.join(failed, "batch_id", "left_semi"),
        )
        return (
            rejected.rule_details(rules).join(self.first_failures.select("batch_id", "rule"), ["batch_id", "rule"], "left_semi")
            .join(self.batches.select("batch_id", F.col("loaded_by").alias("run_user")), "batch_id")
            .select(
                F.col("batch_id").cast("long").alias("error_id"),
                "batch_id",
                "rule",
                "detail",
                "run_user",
            )
            .distinct()
        )
