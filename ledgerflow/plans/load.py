"""The ledger load: validate, log, add clients, replace months, rewrite balances.

``load_batches`` writes a load into a ``LedgerStore`` in an order that makes
a restart safe: the error log and the clients first (so every month finds its
clients), then the months, then the balances computed from the final ledger.
The log is written while clients and lines are, as neither needs the other;
lines count only once their months are listed, after the log is complete. Each
step skips or rewrites what an earlier, stopped run of the same deliveries
already wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.ledger import LEDGER_COLUMNS, LedgerPlan, closing_balances
from ledgerflow.session import materialize
from ledgerflow.sources.store import LedgerStore
from ledgerflow.sources.tables import Inputs


def load_batches(plan: LedgerPlan, store: LedgerStore) -> DataFrame:
    """Run the load of ``plan`` into ``store`` and return the store's ledger lines.

    The plan's client register should be the store's when the store has one
    (``plan_for_store`` arranges this). A month already in the store from a
    batch received later than this load's batch for it is kept.
    """
    plan.checks.outcome_table  # both threads read it; it is written here, once
    with ThreadPoolExecutor(1) as beside:
        logged = beside.submit(inheritable_thread_target(store.spark)(lambda: store.log_rejections(plan.checks.error_log())))
        load = _write_lines(plan, store)
        logged.result()
    store.list_months(load)

    opening = store.balances() if store._exists("balances") else plan.opening_balances
    store.write_balances(closing_balances(opening, store.months()))
    return store.ledger().select(*LEDGER_COLUMNS)


def _write_lines(plan: LedgerPlan, store: LedgerStore) -> int:
    """Add the load's clients and write the lines of the months that it supplies; gives the number to list them by."""
    if not store.has_clients():
        plan.client_register.select("client_id", "client_name", "address", "client_tax_id").write.mode(
            "overwrite"  # what a stopped first write left
        ).parquet(store.path("clients"))
    store.append_clients(plan.new_clients.select("client_id", "client_name", "address", "client_tax_id"))

    received = plan.checks.batches.select("batch_id", "received_at")
    stored = store.months().select("period", "entity_id", F.struct("received_at", "batch_id").alias("old"))
    # The months this load supplies, one row per month, decided before any line is read.
    incoming = plan.winners.join(received, "batch_id").select(
        F.col("p_key").alias("period"), "entity_id", F.struct("received_at", "batch_id").alias("new")
    )
    keep = (
        incoming.join(stored, ["period", "entity_id"], "left")
        .filter(F.col("old").isNull() | (F.col("new") >= F.col("old")))
        .select(F.col("new.batch_id").alias("batch_id"))
    )
    lines = plan.ledger().join(keep, "batch_id", "left_semi").join(received, "batch_id")
    return store.write_lines(lines)


def reload_rejected(inputs: Inputs, store: LedgerStore) -> DataFrame:
    """Judge the batches in the store's error log again and load those that now pass.

    For use after missing accounts or addresses were added to the
    dictionaries in ``inputs``. The log keeps its entries. An accepted batch
    is ``loaded`` if it now supplies its company-month and ``outdated`` if a
    newer one does. Doing this again changes nothing.
    """
    before = materialize(store.entries().select("batch_id", F.col("message").alias("rule_before")), "rejected-before")
    rejected = before.select("batch_id")
    again = inputs.with_tables(
        **{name: inputs.table(name).join(rejected, "batch_id", "left_semi") for name in ("deliveries", "stmt_headers", "stmt_lines")}
    )
    plan = plan_for_store(LedgerPlan.from_inputs(again), store)
    loaded = load_batches(plan, store).groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    rule = F.col("rule_after")
    return (
        before.join(plan.checks.outcomes().select("batch_id", F.col("rule").alias("rule_after")), "batch_id")
        .join(loaded, "batch_id", "left")
        .select(
            "batch_id",
            "rule_before",
            "rule_after",
            F.when(rule.isNotNull(), "rejected").when(F.col("lines").isNotNull(), "loaded").otherwise("outdated").alias("outcome"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines_loaded"),
        )
    )


def plan_for_store(plan: LedgerPlan, store: LedgerStore) -> LedgerPlan:
    """The same load, resolving clients against the store's register when it has one."""
    if store.has_clients():
        return LedgerPlan(plan.checks, store.clients(), plan.opening_balances)
    return plan
