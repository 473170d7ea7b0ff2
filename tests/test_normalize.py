"""Column expressions against hand-worked cases, including odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import normalize as N

D = dt.date


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts(spark):
    cases = {
        "1 234,56": Decimal("1234.5600"),
        "1,234.56": Decimal("1234.5600"),
        "1.234,56": Decimal("1234.5600"),
        "1,234": Decimal("1.2340"),
        "-12,5": Decimal("-12.5000"),
        "1335": Decimal("1335.0000"),
        "+7.": Decimal("7.0000"),
        ".5": Decimal("0.5000"),
        "1.23455": Decimal("1.2346"),
        "-1.23455": Decimal("-1.2346"),
        "1,234,567": None,
        "1e3": None,
        "": None,
        "abc": None,
        "1 234": None,
        "12345678901234567890": None,
    }
    assert _one(spark, N.amount, list(cases)) == list(cases.values())


def test_dates(spark):
    cases = {
        "20240304": D(2024, 3, 4),
        "2024-03-04": D(2024, 3, 4),
        "2024/03/04": D(2024, 3, 4),
        "04.03.2024": D(2024, 3, 4),
        "04-03-2024": D(2024, 3, 4),
        "4.3.2024": D(2024, 3, 4),
        "31.02.2024": None,
        "15032024": None,
        "": None,
        "2024030412": None,
        "29.02.2024": D(2024, 2, 29),
        "1.1.20241": None,
    }
    assert _one(spark, N.date, list(cases)) == list(cases.values())


def test_tax_ids_and_text(spark):
    assert _one(spark, N.tax_id_without_prefix, ["PL123", "A123", "123", "PL", None, "PL123  "]) == [
        "123", "23", "123", "PL", None, "123"]
    assert _one(spark, N.clean_text, ["a<b>c:d\\e/f\\ng&h", None, "   ", "x" * 256, " a\nb "]) == [
        "a?b?c?d?e!f g&h", "", "", "x" * 255, "a\nb"]


def test_amount_text(spark):
    vals = [Decimal("100"), Decimal("1234.5"), Decimal("-7.1"), Decimal("-0.004"), Decimal("0.005"), None]
    assert _one(spark, N.amount_text, vals, "v decimal(19,4)") == [
        "100.00", "1234.50", "-7.10", "0.00", "0.01", ""]


def test_period_bounds(spark):
    df = spark.createDataFrame([("202303",), ("202402",), ("202413",), ("2023 7",)], "p string")
    got = df.select(N.period_first_day("p"), N.period_last_day("p")).collect()
    assert [tuple(r) for r in got] == [
        (D(2023, 3, 1), D(2023, 3, 31)), (D(2024, 2, 1), D(2024, 2, 29)), (None, None), (None, None)]


def test_addresses(spark):
    df = spark.createDataFrame([(" Nowe Łąki ", "Polna 3")], "city string, street string")
    assert df.select(N.client_address("city", "street")).first()[0] == "Nowe Łąki,ul.Polna 3"
    df = spark.createDataFrame(
        [("12-345", "Miasto", "Polna", "7", "12"), ("12-345", "Miasto", "Polna", "7", "  ")],
        "p string, t string, s string, h string, f string",
    )
    got = [r[0] for r in df.select(N.entity_address("p", "t", "s", "h", "f")).collect()]
    assert got == ["12-345 Miasto,Polna 7 m: 12", "12-345 Miasto,Polna 7"]


@pytest.mark.parametrize("kind,expected", [("headers", "headers"), ("DETAILS  ", "details"), (None, "filing"),
                                           ("XML", "filing")])
def test_output_kind(spark, kind, expected):
    assert _one(spark, N.output_kind, [kind]) == [expected]


def test_a_final_line_break_makes_text_unreadable(spark):
    for end in ("\n", "\r"):
        assert _one(spark, N.amount, ["12,5" + end]) == [None]
        assert _one(spark, N.period_is_valid, ["202403" + end]) == [False]
    assert _one(spark, N.date, ["2024-03-4", "2024-03-04", "4.3.2024\n"]) == [None, D(2024, 3, 4), None]
