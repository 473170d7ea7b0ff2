"""Analyses over the loaded ledger and the delivery log.

All of them are aggregations that combine partially on the map side before
the shuffle, so a company or account that holds a large share of the lines
adds work to many tasks rather than to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key, period_first_day, period_is_valid
from ledgerflow.operators.components import connected_components, with_component_sizes
from ledgerflow.plans.ledger import account_lookup
from ledgerflow.plans.staging import in_tasks, line_tasks
from ledgerflow.session import materialize

WIDE_MONEY = "decimal(38,4)"


def monthly_turnover_by_currency(ledger: DataFrame) -> DataFrame:
    """Lines, outgoing, incoming and net amounts per company, month and currency."""
    a = F.col("amount")
    return ledger.groupBy("entity_id", "period", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(a > 0, a).otherwise(F.lit(0))).cast(WIDE_MONEY).alias("outgoing"),
        F.sum(F.when(a < 0, -a).otherwise(F.lit(0))).cast(WIDE_MONEY).alias("incoming"),
        F.sum(a).cast(WIDE_MONEY).alias("net"),
    )


def top_recipients_per_entity(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Each company's ``k`` recipient accounts receiving the largest totals.

    Totals are aggregated per company and account first; the ranking window
    then sees one row per pair, and Spark's group limit keeps only the top
    ``k`` of each company before the final sort.
    """
    totals = ledger.groupBy("entity_id", "recipient_code").agg(
        F.sum("amount").cast(WIDE_MONEY).alias("total"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("entity_id").orderBy(F.col("total").desc(), F.col("recipient_code").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("entity_id", F.col("rank").cast("int").alias("rank"), "recipient_code", "total", "lines")
    )


def recipient_account_usage(ledger: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    usage = ledger.groupBy("recipient_code").agg(
        F.count_distinct("entity_id").alias("entities"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(WIDE_MONEY).alias("total"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    accounts = account_lookup(bank_accounts).select(F.col("account_code").alias("recipient_code"), "account_no")
    return usage.join(accounts, "recipient_code", "left").select(
        "recipient_code", "account_no", "entities", "lines", "total", "first_period", "last_period"
    )


def late_deliveries(deliveries: DataFrame, stmt_headers: DataFrame, max_days: int = 45) -> DataFrame:
    """Batches received more than ``max_days`` after the end of their month."""
    periods = (
        stmt_headers.select("batch_id", F.rtrim("period").alias("period"))
        .filter(period_is_valid("period"))
        .groupBy("batch_id")
        .agg(F.max("period").alias("period"))
    )
    return (
        deliveries.select("batch_id", "received_at")
        .join(periods, "batch_id")
        .withColumn(
            "days_late",
            F.datediff(F.to_date("received_at"), F.add_months(period_first_day("period"), 1)).cast("int"),
        )
        .filter(F.col("days_late") > max_days)
        .select("batch_id", "period", "received_at", "days_late")
    )


def entity_month_gaps(ledger: DataFrame) -> DataFrame:
    """Months missing from each company's ledger between its first and last month."""
    months = ledger.select("entity_id", "period").distinct()
    spans = months.groupBy("entity_id").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    calendar = spans.select(
        "entity_id",
        F.explode(
            F.sequence(period_first_day("lo"), period_first_day("hi"), F.expr("interval 1 month"))
        ).alias("month"),
    ).select("entity_id", F.date_format("month", "yyyyMM").alias("missing_period"))
    return calendar.join(
        months.withColumnRenamed("period", "missing_period"), ["entity_id", "missing_period"], "left_anti"
    )


def client_name_variants(stmt_headers: DataFrame) -> DataFrame:
    """Tax IDs spelled with more than one client name among staged headers."""
    rows = stmt_headers.dropDuplicates(["batch_id", "row_no"]).withColumn("tax_id_key", key("client_tax_id"))
    names = rows.groupBy("tax_id_key", "client_name").agg(
        F.count(F.lit(1)).alias("header_rows"), F.min("received_at").alias("first_received")
    )
    many = names.groupBy("tax_id_key").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    return names.join(many.select("tax_id_key"), "tax_id_key", "left_semi")


def counterparty_mismatch(ledger_lines: DataFrame) -> DataFrame:
    """Ledger lines whose counterparty tax ID differs from the statement client's."""
    return ledger_lines.filter(
        ~key("counterparty_tax_id").eqNullSafe(key("client_tax_id"))
    ).select("batch_id", "row_no", "entity_id", "period", "statement_no", "client_tax_id", "counterparty_tax_id")


def lines_outside_statement_dates(ledger: DataFrame) -> DataFrame:
    before = F.datediff("date_from", "op_date")
    after = F.datediff("op_date", "date_to")
    return (
        ledger.filter((F.col("op_date") < F.col("date_from")) | (F.col("op_date") > F.col("date_to")))
        .withColumn("days_outside", F.when(F.col("op_date") < F.col("date_from"), before).otherwise(after).cast("int"))
        .select("batch_id", "row_no", "entity_id", "period", "statement_no", "op_date", "date_from", "date_to",
                "days_outside")
    )


def batch_outcome_summary(outcomes: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (
        outcomes.join(deliveries.select("batch_id", "received_at"), "batch_id")
        .groupBy(F.date_format("received_at", "yyyyMM").alias("arrival_month"), "status", "rule")
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("line_rows").cast("long").alias("lines"))
    )


def shared_sender_accounts(ledger: DataFrame) -> DataFrame:
    """Sender accounts used by two or more companies.

    Distinct ``(sender, company)`` pairs are formed first, so each sender's
    company list is built from at most one row per company.
    """
    pairs = ledger.groupBy("sender_code", "entity_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("sender_code")
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.sum("n").cast("long").alias("lines"),
            F.array_sort(F.collect_list("entity_id")).alias("entity_list"),
        )
        .filter(F.col("entities") >= 2)
    )


def yearly_debit_rollup(ledger: DataFrame) -> DataFrame:
    """Debits per company and year, per company, and in total, in one result."""
    return (
        ledger.withColumn("year", F.substring("period", 1, 4))
        .rollup("entity_id", "year")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(WIDE_MONEY).alias("debits"))
    )


def approx_distinct_recipients(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct recipient accounts per company and year."""
    return ledger.groupBy("entity_id", F.substring("period", 1, 4).alias("year")).agg(
        F.approx_count_distinct("recipient_code", rsd).cast("double").alias("recipients_est")
    )


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per company from quantile sketches."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return ledger.groupBy("entity_id").agg(q.alias("q")).select(
        "entity_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_recipient_accounts(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Recipient accounts that receive at least ``min_share`` of all ledger lines.

    Counts per account combine on the map side, so even the shared payee
    account that receives a tenth of all lines costs one partial count per
    task. The share is exact.
    """
    per_account = ledger.groupBy("recipient_code").agg(F.count(F.lit(1)).alias("n"))
    total = ledger.count()
    if total == 0:
        return per_account.select("recipient_code", F.lit(None).cast("double").alias("share_est")).limit(0)
    return per_account.select("recipient_code", (F.col("n") / F.lit(float(total))).alias("share_est")).filter(
        F.col("share_est") >= min_share
    )


def audit_sample_lines(ledger: DataFrame, per_group: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``per_group`` ledger lines per company-month, drawn at random.

    Every line gets a pseudo-random rank from a hash of the seed and its key,
    which is a uniform random permutation within each group that the same
    seed reproduces. Spark's group limit keeps the best ranks per task before
    the shuffle, so a large company-month is never gathered in one task.
    """
    r = F.xxhash64(F.lit(seed), "batch_id", "row_no")
    w = Window.partitionBy("entity_id", "period").orderBy(r, "batch_id", "row_no")
    return (
        ledger.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") <= per_group)
        .select("entity_id", "period", "batch_id", "row_no", "amount")
    )


def forecast_entity_debits(ledger: DataFrame) -> DataFrame:
    """Next-month debit forecast per company from its monthly history.

    Months are numbered on a calendar axis; the forecast is the least-squares
    trend line at the next month, next to the mean of the last three loaded
    months. A company with one month forecasts that month's total.
    """
    months = ledger.groupBy("entity_id", "period").agg(F.sum("amount").cast("double").alias("debits"))
    first = period_first_day("period")
    months = months.withColumn("t", (F.year(first) * 12 + F.month(first)).cast("double"))
    recent = Window.partitionBy("entity_id").orderBy(F.col("t").desc())
    last3 = (
        months.withColumn("_r", F.row_number().over(recent))
        .filter("_r <= 3")
        .groupBy("entity_id")
        .agg(F.avg("debits").alias("recent_mean"))
    )
    fit = months.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("t").alias("last_t"),
        F.max("period").alias("last_period"),
        F.regr_slope("debits", "t").alias("slope"),
        F.regr_intercept("debits", "t").alias("intercept"),
        F.avg("debits").alias("mean"),
    )
    next_t = F.col("last_t") + 1
    trend = F.when(F.col("slope").isNull(), F.col("mean")).otherwise(F.col("intercept") + F.col("slope") * next_t)
    return fit.join(last3, "entity_id").select(
        "entity_id",
        "last_period",
        F.date_format(F.add_months(period_first_day("last_period"), 1), "yyyyMM").alias("forecast_period"),
        F.col("months").cast("long").alias("months"),
        F.round(trend, 2).alias("forecast_trend"),
        F.round(F.col("recent_mean"), 2).alias("forecast_recent_mean"),
    )


def flag_unusual_payments(ledger: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each ledger line by how unusual it is for its company.

    Three signals, each from map-side-combined aggregates: a robust z-score of
    the amount against the company's median and median absolute deviation
    (quantile sketches), how rarely the company pays this recipient, and
    whether the amount is far above what this recipient usually receives from
    the company. Lines scoring at least ``threshold`` are flagged.

    The lines are written once, then dealt out once, to more tasks where there
    are more lines. Figures with one row per company are sent to all tasks.
    """
    lines = ledger.select("batch_id", "row_no", "entity_id", "period", "recipient_code", "amount")
    base = materialize(lines, "scored-lines").withColumn("_amt", F.col("amount").cast("double"))
    med = base.groupBy("entity_id").agg(
        F.percentile_approx("_amt", 0.5, 10000).alias("med"), F.count(F.lit(1)).alias("entity_lines")
    )
    dev = (
        base.join(F.broadcast(med), "entity_id")
        .withColumn("_dev", F.abs(F.col("_amt") - F.col("med")))
        .groupBy("entity_id")
        .agg(F.percentile_approx("_dev", 0.5, 10000).alias("mad"))
    )
    pair = base.groupBy("entity_id", "recipient_code").agg(
        F.count(F.lit(1)).alias("pair_lines"), F.avg("_amt").alias("pair_mean")
    )
    scored = (
        in_tasks(base, line_tasks(base), "entity_id", "recipient_code")
        .join(pair, ["entity_id", "recipient_code"])
        .join(F.broadcast(med), "entity_id")
        .join(F.broadcast(dev), "entity_id")
        .withColumns(
            {
                "amount_z": F.abs(F.col("_amt") - F.col("med")) / F.greatest(F.col("mad") * 1.4826, F.lit(0.01)),
                "recipient_rarity": -F.log10(F.col("pair_lines") / F.col("entity_lines")),
                "pair_ratio": F.abs(F.col("_amt")) / F.greatest(F.abs(F.col("pair_mean")), F.lit(0.01)),
            }
        )
    )
    score = F.least(F.col("amount_z"), F.lit(10.0)) * 0.6 + F.col("recipient_rarity") * 0.25 + F.least(
        F.col("pair_ratio"), F.lit(10.0)
    ) * 0.15
    return scored.select(
        "batch_id",
        "row_no",
        "entity_id",
        "period",
        "recipient_code",
        "amount",
        F.round("amount_z", 4).alias("amount_z"),
        F.round("recipient_rarity", 4).alias("recipient_rarity"),
        F.round(score, 4).alias("score"),
        (score >= threshold).alias("flagged"),
    )


def client_identity_groups(client_register: DataFrame) -> DataFrame:
    """Group register rows that belong to one client.

    Rows link through an equal tax ID key, or through an equal name (upper
    case, outer spaces removed, inner runs of spaces made one) together with
    an equal address ignoring case. Each linking group is turned into a star
    around its smallest ID, so no group emits all its pairs, and the stars
    are merged by connected components.
    """
    rows = client_register.select(
        "client_id",
        key("client_tax_id").alias("tax_key"),
        F.regexp_replace(F.upper(F.trim("client_name")), " +", " ").alias("name_key"),
        F.upper("address").alias("address_key"),
    )
    by_tax = rows.groupBy("tax_key").agg(F.min("client_id").alias("hub"))
    by_name = rows.groupBy("name_key", "address_key").agg(F.min("client_id").alias("hub"))
    edges = (
        rows.join(by_tax, "tax_key").select(F.col("client_id").alias("src"), F.col("hub").alias("dst"))
        .unionByName(
            rows.join(by_name, ["name_key", "address_key"]).select(
                F.col("client_id").alias("src"), F.col("hub").alias("dst")
            )
        )
    )
    groups = with_component_sizes(connected_components(edges))
    return groups.select(
        F.col("node").alias("client_id"), F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
    )


def payment_network_components(ledger: DataFrame) -> DataFrame:
    """Connected payment networks of the accounts in the ledger, direction ignored."""
    edges = ledger.select(F.col("sender_code").alias("src"), F.col("recipient_code").alias("dst")).distinct()
    networks = with_component_sizes(connected_components(edges))
    return networks.select(
        F.col("node").alias("account_code"), F.col("component").alias("component_id"), "component_size"
    )


def statement_reconciliation(ledger: DataFrame, booked_balances: DataFrame) -> DataFrame:
    """One row per statement that the ledger or the bank knows, with what fails to add up.

    Payments lower a balance, so ``line_difference`` is the opening balance
    minus the lines' total minus the closing balance. ``carry_difference``
    compares the opening balance with the closing one of the company's booked
    statement before. Of several reports of one statement the latest counts.
    """
    statement = ["entity_id", "period", "statement_no"]
    keys = [key(c).alias(c) for c in statement]
    lines = ledger.select(*keys, "amount").groupBy(*statement).agg(F.sum("amount").cast("decimal(38,4)").alias("lines_total"))
    booked = booked_balances.select(*keys, F.struct("reported_at", "balance_id", "opening", "closing").alias("report"))
    booked = booked.groupBy(*statement).agg(F.max("report").alias("report")).select(
        *statement, F.col("report.opening").alias("booked_opening"), F.col("report.closing").alias("booked_closing")
    )
    before = Window.partitionBy("entity_id").orderBy("period", "statement_no")
    booked = booked.withColumn("carried", F.lag("booked_closing").over(before))
    opening = F.col("booked_opening").cast("decimal(30,4)")
    return lines.join(booked, statement, "full").select(
        *statement,
        "lines_total",
        "booked_opening",
        "booked_closing",
        "carried",
        (opening - F.col("lines_total").cast("decimal(30,4)") - F.col("booked_closing")).cast("decimal(38,4)").alias("line_difference"),
        (opening - F.col("carried")).cast("decimal(38,4)").alias("carry_difference"),
    )


def intercompany_balances(ledger: DataFrame) -> DataFrame:
    """What each two filing companies paid each other per month and currency.

    An account belongs to the company with the most lines that it sends, then
    to the smaller ``entity_id``. The ledger is read once and summed up by
    account before owners are looked up, so an account that most lines name
    is joined once for each company, month and currency.
    """
    flows = materialize(
        ledger.groupBy("entity_id", key("sender_code").alias("sender"), key("recipient_code").alias("recipient"),
                       key("period").alias("period"), key("currency").alias("currency"))
        .agg(F.sum("amount").cast(WIDE_MONEY).alias("paid"), F.count(F.lit(1)).alias("lines")),
        "account-flows",
    )
    sent = flows.groupBy("sender", "entity_id").agg(F.sum("lines").alias("lines"))
    owners = sent.groupBy(F.col("sender").alias("recipient")).agg(
        F.min(F.struct((-F.col("lines")).alias("most"), "entity_id"))["entity_id"].alias("payee")
    )
    payer, payee = F.col("entity_id"), F.col("payee")
    nothing = F.lit(0).cast(WIDE_MONEY)
    return (
        flows.join(owners, "recipient")
        .filter(payer != payee)
        .groupBy("period", "currency", F.least(payer, payee).alias("company_a"), F.greatest(payer, payee).alias("company_b"))
        .agg(
            F.sum(F.when(payer < payee, F.col("paid")).otherwise(nothing)).cast(WIDE_MONEY).alias("a_to_b"),
            F.sum(F.when(payer > payee, F.col("paid")).otherwise(nothing)).cast(WIDE_MONEY).alias("b_to_a"),
            F.sum(F.when(payer < payee, F.col("paid")).otherwise(-F.col("paid"))).cast(WIDE_MONEY).alias("net"),
            F.sum("lines").alias("payments"),
        )
    )
