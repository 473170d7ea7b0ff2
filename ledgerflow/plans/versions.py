"""Report versions in force for a month, and running the version chosen.

The version table holds one row per report type and first month of use and
does not grow with the data, so it is broadcast to the as-of lookup: each
requested month takes the version with the greatest start month not after
it, compared as ``yyyyMM`` text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.normalize import period_is_valid

STATEMENT_REPORT = "WB"

# A version's report: a column expression over the request's month.
Renderer = Callable[[Column], Column]


def _month_only(period: Column) -> Column:
    """The versions in force all report only the requested month."""
    return period


def versions_in_force(pairs: DataFrame, form_versions: DataFrame) -> DataFrame:
    """``pairs`` (``report_type``, ``period``) with the version in force, or null.

    Malformed months get no version.
    """
    v = F.broadcast(
        form_versions.select(
            F.col("report_type").alias("v_type"), F.col("valid_from").alias("v_from"), F.col("version").alias("v_version")
        )
    )
    cond = (
        (F.col("report_type") == F.col("v_type"))
        & (F.col("v_from") <= F.col("period"))
        & period_is_valid(F.col("period"))
    )
    keys = pairs.columns
    return (
        pairs.join(v, cond, "left")
        .groupBy(*keys)
        .agg(F.max_by("v_version", "v_from").alias("version"))
    )


def resolve_report_versions(form_versions: DataFrame, filing_requests: DataFrame) -> DataFrame:
    """Every report type paired with every requested month, with the version in force.

    The report types come from the fixed-size version table, so the pairs
    are formed by exploding that short list onto each distinct month.
    """
    types = sorted({r[0] for r in form_versions.select("report_type").distinct().collect()})
    periods = filing_requests.select("period").distinct()
    pairs = periods.select(F.explode(F.array(*[F.lit(t) for t in types])).alias("report_type"), "period")
    return versions_in_force(pairs, form_versions).select("report_type", "period", "version")


def run_report_version(
    filing_requests: DataFrame,
    form_versions: DataFrame,
    report_type: str = STATEMENT_REPORT,
    renderers: Mapping[str, Renderer] | None = None,
) -> DataFrame:
    """Each request with the version in force for its month and that version's result.

    ``renderers`` maps a version name to its report; versions without an
    entry report the requested month.
    """
    pairs = filing_requests.select("request_id", "period", F.lit(report_type).alias("report_type"))
    found = versions_in_force(pairs, form_versions)
    result = _month_only(F.col("period"))
    for name, render in (renderers or {}).items():
        result = F.when(F.col("version") == name, render(F.col("period"))).otherwise(result)
    ok = F.col("version").isNotNull()
    return found.select(
        "request_id",
        "period",
        "version",
        F.when(ok, "ok").otherwise("no_version").alias("status"),
        F.when(ok, result).alias("result"),
    )
