"""Staged header and line rows, de-duplicated and given matching keys.

Files are sometimes staged twice, row for row, so a staged row counts once
per ``(batch_id, row_no)``. Matching keys (upper case, no trailing spaces) are
added next to the original text, which is kept for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import key

# Staged header columns in file order, with the widest value each may hold.
HEADER_WIDTHS = {
    "entity_id": 10,
    "period": 6,
    "statement_no": 5,
    "date_from": 10,
    "date_to": 10,
    "issued_on": 10,
    "client_name": 100,
    "client_tax_id": 20,
    "form_code": 20,
    "office_code": 20,
    "schema_version": 20,
}

# Staged line columns in file order, with the widest value each may hold.
LINE_WIDTHS = {
    "line_no": 10,
    "entity_id": 10,
    "period": 6,
    "statement_no": 5,
    "op_date": 10,
    "currency": 10,
    "amount": 20,
    "description": 100,
    "sender_code": 20,
    "recipient_code": 20,
    "counterparty_name": 100,
    "counterparty_tax_id": 20,
}

HEADER_DATES = ("date_from", "date_to", "issued_on")

STATEMENT_KEY = ["batch_id", "e_key", "p_key", "s_key"]

# Lines that a task sorts, on average, where there are more than a few tasks' worth of them.
TASK_LINES = 250_000


def line_tasks(stmt_lines: DataFrame) -> int | None:
    """How many tasks share the sorting of these lines, or None if they are few and Spark may choose."""
    tasks = stmt_lines.count() // TASK_LINES + 1
    return tasks if tasks > stmt_lines.sparkSession.sparkContext.defaultParallelism else None


def by_statement(lines: DataFrame, tasks: int | None) -> DataFrame:
    """Lines with each statement's in one task.

    The number of tasks follows the number of lines. Left to itself, Spark
    joins small shuffled blocks, and as lines compress well, a task would sort
    millions of them.
    """
    return lines.repartition(*([tasks] if tasks else []), *STATEMENT_KEY)


def in_tasks(rows: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Rows dealt by ``columns`` to as many tasks as ``line_tasks`` says, or left as they are."""
    return rows.repartition(tasks, *columns) if tasks else rows


def with_statement_keys(df: DataFrame) -> DataFrame:
    """Adds the matching keys of a row's company, month and statement number."""
    return df.withColumns(
        {
            "e_key": key("entity_id"),
            "p_key": key("period"),
            "s_key": key("statement_no"),
        }
    )


def staged_headers(stmt_headers: DataFrame) -> DataFrame:
    """Distinct staged header rows with entity, period, statement, name and tax keys."""
    return with_statement_keys(stmt_headers.dropDuplicates(["batch_id", "row_no"])).withColumns(
        {"n_key": key("client_name"), "t_key": key("client_tax_id")}
    )


def staged_lines(stmt_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct staged line rows with entity, period and statement keys.

    Rows are clustered by statement key before the copies are dropped, so the
    de-duplication and the later join to headers on the statement key share
    one shuffle. The statement key is finer than the batch, so a company that
    delivers most of the data still spreads over many tasks, as many as
    ``line_tasks`` says.
    """
    return by_statement(with_statement_keys(stmt_lines), tasks).dropDuplicates([*STATEMENT_KEY, "row_no"])
