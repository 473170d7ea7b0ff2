"""Dictionaries seeded twice. All companies, accounts and addresses are made up."""

import pytest

from ledgerflow import jobs
from ledgerflow.sources.tables import Inputs


def inputs(spark, firms, accounts, addresses):
    return Inputs(spark, None, {
        "firms": spark.createDataFrame(firms, "entity_id string, name string, town string"),
        "bank_accounts": spark.createDataFrame(accounts, "account_code string, account_no string"),
        "client_addresses": spark.createDataFrame(addresses, "client_tax_id string, city string, street string"),
    })


@pytest.fixture
def seeds(spark):
    return inputs(
        spark,
        [("b2", "Młyn", "Brzezina"), ("B2 ", "Młyn drugi", "Brzezina"), ("A1", "Tartak", "Bobrowo")],
        [("s1", "111"), ("S1", "222"), ("R1 ", "333")],
        [("PL7", " Jaworek ", "Rynek 2"), ("pl7", "Other", "Street 1")],
    )


def entries(df):
    return sorted(map(tuple, df.collect()))


FIRST = [("accounts", "R1 ", "333"), ("accounts", "S1", "222"), ("addresses", "PL7", "Jaworek,ul.Rynek 2"),
         ("companies", "A1", "Tartak"), ("companies", "B2 ", "Młyn drugi")]


def test_a_later_run_adds_only_new_accounts_and_addresses(spark, seeds, tmp_path):
    root = str(tmp_path / "dictionaries")
    assert entries(jobs.seed_stored_dictionaries(seeds, root)) == FIRST
    assert entries(jobs.seed_stored_dictionaries(seeds, root)) == FIRST
    altered = inputs(spark, [("A1", "Renamed", "x"), ("C3", "New", "x")], [("S1 ", "999"), ("T9", "444")], [("PL7 ", "x", "y"), ("PL8", "Perkozy", "Portowa 7")])
    assert entries(jobs.seed_stored_dictionaries(altered, root)) == sorted([*FIRST, ("accounts", "T9", "444"), ("addresses", "PL8", "Perkozy,ul.Portowa 7")])
    assert {r.town for r in spark.read.parquet(f"{root}/companies").collect()} == {"Brzezina", "Bobrowo"}


def test_what_a_stopped_first_write_left_is_replaced(spark, seeds, tmp_path):
    root = str(tmp_path / "dictionaries")
    jobs.seed_stored_dictionaries(seeds, root)
    for name in ("companies", "accounts"):
        (tmp_path / "dictionaries" / name / "_SUCCESS").unlink()
    assert entries(jobs.seed_stored_dictionaries(seeds, root)) == FIRST


def test_empty_seeds(spark, seeds, tmp_path):
    root = str(tmp_path / "dictionaries")
    assert entries(jobs.seed_stored_dictionaries(inputs(spark, [], [], []), root)) == []
    assert entries(jobs.seed_stored_dictionaries(seeds, root)) == FIRST
