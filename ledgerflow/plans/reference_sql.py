"""Independent SQL statements of what some jobs return, for DuckDB over the input tables.

Each statement reads the input tables as views named after them and returns
the same columns as the job of the same name. They are written from the rules
directly, without the Spark plans, so tests can compare the two.
"""

from __future__ import annotations

_KEY = "upper(rtrim({}))"


def _k(col: str) -> str:
    return _KEY.format(col)


_DISTINCT_HEADERS = "(SELECT DISTINCT ON (batch_id, row_no) * FROM stmt_headers)"
_DISTINCT_LINES = "(SELECT DISTINCT ON (batch_id, row_no) * FROM stmt_lines)"

CHECK_NOT_EMPTY = f"""
SELECT d.batch_id, '0 wierszy w tmp_wb_na' AS detail
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM stmt_headers h WHERE h.batch_id = d.batch_id)
"""

CHECK_SINGLE_ENTITY = f"""
WITH v AS (SELECT DISTINCT batch_id, {_k('entity_id')} AS detail FROM stmt_headers)
SELECT batch_id, detail FROM v
WHERE batch_id IN (SELECT batch_id FROM v GROUP BY batch_id HAVING count(*) >= 2)
"""

CHECK_SINGLE_PERIOD = f"""
WITH v AS (SELECT DISTINCT batch_id, {_k('period')} AS detail FROM stmt_headers)
SELECT batch_id, detail FROM v
WHERE batch_id IN (SELECT batch_id FROM v GROUP BY batch_id HAVING count(*) >= 2)
"""

CHECK_KNOWN_ENTITY = f"""
SELECT batch_id, max({_k('entity_id')}) AS detail FROM stmt_headers GROUP BY batch_id
HAVING max({_k('entity_id')}) NOT IN (SELECT {_k('entity_id')} FROM firms)
"""

CHECK_CLOSED_PERIOD = f"""
SELECT DISTINCT batch_id, {_k('period')} AS detail FROM stmt_headers WHERE {_k('period')} >= '202701'
"""

CHECK_UNIQUE_STATEMENTS = f"""
WITH h AS {_DISTINCT_HEADERS},
c AS (SELECT batch_id, {_k('statement_no')} AS s, count(*) AS n FROM h GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT DISTINCT h.batch_id,
  'Podm:' || {_k('h.entity_id')} || ' / NUM:' || c.s || ' / MIES:' || {_k('h.period')}
  || '  / Ile razy:' || CAST(c.n AS VARCHAR) AS detail
FROM h JOIN c ON h.batch_id = c.batch_id AND {_k('h.statement_no')} = c.s
"""

CHECK_HEADERS_HAVE_LINES = f"""
SELECT DISTINCT h.batch_id,
  'Podm:' || {_k('h.entity_id')} || ' / NUM:' || {_k('h.statement_no')} || ' / MIES:' || {_k('h.period')} AS detail
FROM stmt_headers h
WHERE NOT EXISTS (
  SELECT 1 FROM stmt_lines l
  WHERE l.batch_id = h.batch_id AND {_k('l.entity_id')} = {_k('h.entity_id')}
    AND {_k('l.period')} = {_k('h.period')} AND {_k('l.statement_no')} = {_k('h.statement_no')})
"""

CHECK_SENDER_ACCOUNTS = f"""
SELECT DISTINCT batch_id, {_k('sender_code')} AS detail FROM stmt_lines
WHERE {_k('sender_code')} = '' OR {_k('sender_code')} NOT IN (SELECT {_k('account_code')} FROM bank_accounts)
"""

CHECK_RECIPIENT_ACCOUNTS = f"""
SELECT DISTINCT batch_id, {_k('recipient_code')} AS detail FROM stmt_lines
WHERE {_k('recipient_code')} = ''
   OR {_k('recipient_code')} NOT IN (SELECT {_k('account_code')} FROM bank_accounts)
"""

CHECK_CLIENT_ADDRESSES = f"""
SELECT DISTINCT batch_id, {_k('client_tax_id')} AS detail FROM stmt_headers
WHERE {_k('client_tax_id')} NOT IN (SELECT {_k('client_tax_id')} FROM client_addresses)
"""

CLIENT_ADDRESS_TEXT = """
SELECT client_tax_id, substring(trim(city, ' ') || ',ul.' || street, 1, 100) AS address FROM client_addresses
"""

ENTITY_ADDRESS_TEXT = """
SELECT entity_id,
  postcode || ' ' || town || ',' || street || ' ' || house_no
  || CASE WHEN trim(flat_no, ' ') = '' THEN '' ELSE ' m: ' || flat_no END AS address
FROM firms
"""

NORMALIZE_TAX_IDS = """
SELECT entity_id, tax_id,
  CASE WHEN length(rtrim(tax_id)) < 3 THEN tax_id
       WHEN regexp_matches(tax_id, '^[A-Za-z]') THEN rtrim(substring(tax_id, 3))
       ELSE rtrim(tax_id) END AS nip
FROM firms
"""

SANITIZE_TEXT = r"""
SELECT entity_id,
  CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN ''
  ELSE rtrim(substring(translate(replace(trim(name, ' '), '\n', ' '), '<>:\/', '????!'), 1, 255)) END AS clean_name
FROM firms
"""

PERIOD_BOUNDS = """
WITH p AS (SELECT period FROM stmt_headers UNION SELECT period FROM filing_requests)
SELECT period,
  CASE WHEN regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])$') THEN strptime(period, '%Y%m')::DATE END AS first_day,
  CASE WHEN regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])$') THEN last_day(strptime(period, '%Y%m')::DATE) END
    AS last_day
FROM p
"""

RESOLVE_CLIENTS = f"""
SELECT h.batch_id, h.row_no,
  (SELECT max(c.client_id) FROM client_register c
   WHERE {_k('c.client_name')} = {_k('h.client_name')} AND {_k('c.client_tax_id')} = {_k('h.client_tax_id')})
   AS client_id
FROM {_DISTINCT_HEADERS} h
"""

LATE_DELIVERIES = """
WITH p AS (
  SELECT batch_id, max(rtrim(period)) AS period FROM stmt_headers
  WHERE regexp_matches(rtrim(period), '^[0-9]{4}(0[1-9]|1[0-2])$') GROUP BY batch_id)
SELECT * FROM (
  SELECT d.batch_id, p.period, d.received_at,
    CAST(date_diff('day', strptime(p.period, '%Y%m')::DATE + INTERVAL 1 MONTH, d.received_at::DATE) AS INTEGER)
      AS days_late
  FROM deliveries d JOIN p USING (batch_id)) t
WHERE days_late > 45
"""

CLIENT_NAME_VARIANTS = f"""
WITH h AS (SELECT {_k('client_tax_id')} AS tax_id_key, client_name, received_at FROM {_DISTINCT_HEADERS}),
n AS (SELECT tax_id_key, client_name, count(*) AS header_rows, min(received_at) AS first_received
      FROM h GROUP BY 1, 2)
SELECT * FROM n WHERE tax_id_key IN (SELECT tax_id_key FROM n GROUP BY 1 HAVING count(*) >= 2)
"""

RESOLVE_REPORT_VERSIONS = """
WITH t AS (SELECT DISTINCT report_type FROM form_versions),
p AS (SELECT DISTINCT period FROM filing_requests)
SELECT t.report_type, p.period,
  (SELECT arg_max(v.version, v.valid_from) FROM form_versions v
   WHERE v.report_type = t.report_type AND v.valid_from <= p.period
     AND regexp_matches(p.period, '^[0-9]{4}(0[1-9]|1[0-2])$')) AS version
FROM t CROSS JOIN p
"""

RUN_REPORT_VERSION = """
WITH r AS (
  SELECT request_id, period,
    (SELECT arg_max(v.version, v.valid_from) FROM form_versions v
     WHERE v.report_type = 'WB' AND v.valid_from <= period
       AND regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])$')) AS version
  FROM filing_requests)
SELECT request_id, period, version,
  CASE WHEN version IS NULL THEN 'no_version' ELSE 'ok' END AS status,
  CASE WHEN version IS NULL THEN NULL ELSE period END AS result
FROM r
"""

SEED_BALANCES = f"""
SELECT entity_id, CAST(opening AS DECIMAL(19,4)) AS opening, CAST(closing AS DECIMAL(19,4)) AS closing
FROM opening_balances
UNION ALL
SELECT min(entity_id), CAST(0 AS DECIMAL(19,4)), CAST(0 AS DECIMAL(19,4)) FROM firms
WHERE {_k('entity_id')} NOT IN (SELECT {_k('entity_id')} FROM opening_balances)
GROUP BY {_k('entity_id')}
"""

QUERIES = {
    "check_not_empty": CHECK_NOT_EMPTY,
    "check_single_entity": CHECK_SINGLE_ENTITY,
    "check_single_period": CHECK_SINGLE_PERIOD,
    "check_known_entity": CHECK_KNOWN_ENTITY,
    "check_closed_period": CHECK_CLOSED_PERIOD,
    "check_unique_statements": CHECK_UNIQUE_STATEMENTS,
    "check_headers_have_lines": CHECK_HEADERS_HAVE_LINES,
    "check_sender_accounts": CHECK_SENDER_ACCOUNTS,
    "check_recipient_accounts": CHECK_RECIPIENT_ACCOUNTS,
    "check_client_addresses": CHECK_CLIENT_ADDRESSES,
    "client_address_text": CLIENT_ADDRESS_TEXT,
    "entity_address_text": ENTITY_ADDRESS_TEXT,
    "normalize_tax_ids": NORMALIZE_TAX_IDS,
    "sanitize_text": SANITIZE_TEXT,
    "period_bounds": PERIOD_BOUNDS,
    "resolve_clients": RESOLVE_CLIENTS,
    "late_deliveries": LATE_DELIVERIES,
    "client_name_variants": CLIENT_NAME_VARIANTS,
    "resolve_report_versions": RESOLVE_REPORT_VERSIONS,
    "run_report_version": RUN_REPORT_VERSION,
    "seed_balances": SEED_BALANCES,
}
