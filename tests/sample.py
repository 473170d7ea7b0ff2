"""A small statement delivery built by the tests: one company, one month, four statements, seven lines.

All names, tax IDs, addresses, goods, amounts and account numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

HEADER_COLS = ["batch_id", "row_no", "entity_id", "period", "statement_no", "date_from", "date_to", "issued_on",
               "client_name", "client_tax_id", "form_code", "office_code", "schema_version", "received_at"]
LINE_COLS = ["batch_id", "row_no", "line_no", "entity_id", "period", "statement_no", "op_date", "currency", "amount",
             "description", "sender_code", "recipient_code", "counterparty_name", "counterparty_tax_id", "received_at"]

CLIENTS = [("Piekarnia Zorza", "PL7310000011", "Zielonka Dolna", "Młyńska 4"),
           ("Tartak Bobrek", "PL7310000028", "Bobrowo", "Leśna 19"),
           ("Studio Kropka", "PL7310000035", "Jaworek", "Rynek 2"),
           ("Żegluga Perkoz", "PL7310000042", "Perkozy", "Portowa 7")]
STATEMENTS = ["A1", "A2", "B7", "C3"]
# Row, statement, day, amount, description, recipient. The amounts add up to 5000.
LINES = [(1, "A1", 3, "212,40", "Mąka żytnia", "R10"), (2, "A1", 5, "87,60", "Drożdże", "R10"),
         (3, "A2", 9, "1540", "Deski sosnowe", "R20"), (4, "B7", 12, "660,25", "Plakaty", "R30"),
         (5, "C3", 17, "2300", "Czarter łodzi", "R40"), (6, "C3", 18, "49,75", "Cumy", "R40"),
         (7, "C3", 20, "150", "Mapy jezior", "R40")]
ACCOUNTS = {code: f"7{number:025d}" for number, code in enumerate(["S01", "R10", "R20", "R30", "R40"])}


def headers(batch_id=1, received=dt.datetime(2023, 6, 2, 8, 0), period="202305"):
    month = f"{period[4:]}.{period[:4]}"
    return [[batch_id, n, "MK07", period, number, f"{n:02d}.{month}", f"25.{month}", f"26.{month}", name, tax, "F1", "0000",
             "1.0\t\t", received] for n, (number, (name, tax, _, _)) in enumerate(zip(STATEMENTS, CLIENTS), start=1)]


def lines(batch_id=1, received=dt.datetime(2023, 6, 2, 8, 0), period="202305"):
    rows = []
    for no, number, day, amount, text, recipient in LINES:
        name, tax = CLIENTS[STATEMENTS.index(number)][:2]
        rows.append([batch_id, no, str(no), "MK07", period, number, f"{day:02d}.{period[4:]}.{period[:4]}", "PLN", amount, text,
                     "S01", recipient, name, tax, received])
    return rows


def write_tables(spark, stmt_headers, stmt_lines, deliveries=None, requests=None, register=None, balances=None) -> str:
    """Write the delivery and its dictionaries as Parquet tables into a new folder."""
    folder = tempfile.mkdtemp(prefix="ledgerflow-sample-")
    batches = sorted({(r[0], r[-1]) for r in stmt_headers} | {(r[0], r[-1]) for r in stmt_lines})
    tables = {
        "stmt_headers": (stmt_headers, ", ".join(f"{c} {'bigint' if c == 'batch_id' else 'int' if c == 'row_no' else 'timestamp_ntz' if c == 'received_at' else 'string'}" for c in HEADER_COLS)),
        "stmt_lines": (stmt_lines, ", ".join(f"{c} {'bigint' if c == 'batch_id' else 'int' if c == 'row_no' else 'timestamp_ntz' if c == 'received_at' else 'string'}" for c in LINE_COLS)),
        "deliveries": (deliveries or [(b, f"headers_{b}.txt", f"lines_{b}.txt", t, "tester") for b, t in batches],
                       "batch_id bigint, header_file string, line_file string, received_at timestamp_ntz, "
                       "loaded_by string"),
        "firms": ([("MK07", "PL7319999990", "Młyn Kalina sp. k.", "PL", "Polska", "Lubelskie", "Brzeziński", "Brzezina",
                    "Polna", "5", "3", "Brzezina", "21-077", "0420"),
                   ("MK08", "PL7319999983", "Młyn Malina sp. k.", "PL", "Polska", "Lubelskie", "Brzeziński", "Brzezina",
                    "Polna", "8", "", "Brzezina", "21-077", "0421")],
                  "entity_id string, tax_id string, name string, country_code string, country string, "
                  "province string, county string, municipality string, street string, house_no string, "
                  "flat_no string, town string, postcode string, office_code string"),
        "bank_accounts": (list(ACCOUNTS.items()),
                          "account_code string, account_no string"),
        "client_addresses": ([(t, c, s) for _, t, c, s in CLIENTS], "client_tax_id string, city string, street string"),
        "client_register": (register or [], "client_id bigint, client_name string, address string, "
                                            "client_tax_id string"),
        "opening_balances": (balances or [("MK07", Decimal("12500"), Decimal("0")), ("MK08", Decimal("640"), Decimal("0"))],
                             "entity_id string, opening decimal(19,4), closing decimal(19,4)"),
        "form_versions": ([("WB", "202006", "first"), ("WB", "202209", "second")], "report_type string, valid_from string, version string"),
        "filing_requests": (requests or [(1, "MK07", "202305", dt.datetime(2023, 6, 6, 7, 8, 9, 120000), "xml")],
                            "request_id bigint, entity_id string, period string, requested_at timestamp_ntz, "
                            "output string"),
        "raw_files": ([], "file_name string, batch_id bigint, kind string, received_at timestamp_ntz, "
                          "content binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame([tuple(r) for r in rows], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
