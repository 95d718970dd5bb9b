"""Reference SQL (DuckDB dialect) for the quality reports and master loads, used by the tests."""

from __future__ import annotations

from feedgate.plans.validation_sql import (
    RANKED_CTE,
    STAGING,
    TYPED_CTE,
    sql_fold,
)

_WIDTHS = {"invoice_no": 100, "invoice_dt": 100, "cust_name": 1000, "warehouse_loc": 1000,
           "qty": 100, "price_amt": 100, "partner_code": 100}
_CONVERTED = {"invoice_no": "invoice_no_c", "invoice_dt": "invoice_dt_c", "qty": "qty_c",
              "price_amt": "price_amt_c", "partner_code": "partner_code_c"}


def _profile_row(c: str) -> str:
    mismatch = f"count(*) FILTER (WHERE {c} <> '' AND {_CONVERTED[c]} IS NULL)" if c in _CONVERTED else "0"
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} = '') AS n_empty, {mismatch} AS n_mismatch, "
            f"count(*) - count(*) FILTER (WHERE {c} IS NULL) - count(*) FILTER (WHERE {c} = '') - {mismatch} AS n_valid, "
            f"count(*) FILTER (WHERE length({c}) > {_WIDTHS[c]}) AS n_over_width FROM typed")


COLUMN_QUALITY_PROFILE_SQL = f"WITH {TYPED_CTE} " + " UNION ALL ".join(
    _profile_row(c) for c in STAGING.split(", "))

DUPLICATE_INVOICE_KEYS_SQL = f"""WITH {TYPED_CTE}, g AS (
  SELECT key, count(*) AS n_rows,
    count(*) - count(DISTINCT ({STAGING})) AS n_exact_repeats,
    count(DISTINCT invoice_dt_c) AS n_dates, min(invoice_dt_c) AS first_dt, max(invoice_dt_c) AS last_dt,
    count(DISTINCT partner_code) AS n_partner_texts
  FROM typed GROUP BY key)
SELECT * FROM g WHERE n_rows >= 2"""

CROSS_PARTNER_INVOICE_CONFLICTS_SQL = f"""WITH {TYPED_CTE}, {RANKED_CTE},
g AS (
  SELECT key, list_sort(list(DISTINCT partner_code_c) FILTER (WHERE partner_code_c IS NOT NULL)) AS partner_codes,
         count(*) AS n_rows,
         any_value(partner_code_c) FILTER (WHERE rn = 1) AS winner_code
  FROM ranked WHERE key IS NOT NULL GROUP BY key)
SELECT key, partner_codes, n_rows, winner_code FROM g WHERE len(partner_codes) >= 2"""

DATE_FORMATS_BY_PARTNER_SQL = f"""WITH {TYPED_CTE}, shaped AS (
  SELECT partner_code, invoice_dt, invoice_dt_c,
    CASE WHEN invoice_dt IS NULL THEN 'null' WHEN invoice_dt = '' THEN 'empty'
         WHEN regexp_full_match(invoice_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso_date'
         WHEN regexp_full_match(invoice_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') THEN 'iso_datetime'
         WHEN regexp_full_match(invoice_dt, '[0-9]{{8}}') THEN 'compact'
         WHEN regexp_full_match(invoice_dt, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN 'dash'
         WHEN regexp_full_match(invoice_dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'slash'
         ELSE 'other' END AS shape
  FROM typed)
SELECT partner_code, shape, count(*) AS n_rows, count(invoice_dt_c) AS n_converted,
  count(*) FILTER (WHERE shape IN ('dash', 'slash')
                   AND TRY_CAST(regexp_extract(invoice_dt, '^([0-9]{{1,2}})[-/]', 1) AS INTEGER) > 12) AS n_first_over_12
FROM shaped GROUP BY partner_code, shape"""

UNKNOWN_LOCATIONS_BY_PARTNER_SQL = f"""WITH {TYPED_CTE}, pairs AS (
  SELECT t.partner_code_c, t.warehouse_loc,
    EXISTS (SELECT 1 FROM locations l WHERE l.partner_code = t.partner_code_c
            AND {sql_fold('l.location')} = {sql_fold('t.warehouse_loc')}) AS in_master
  FROM typed t WHERE t.partner_code_c IS NOT NULL AND t.warehouse_loc IS NOT NULL)
SELECT partner_code_c, {sql_fold('warehouse_loc')} AS location_key, count(*) AS n_rows,
  list_sort(list(DISTINCT warehouse_loc)) AS spellings
FROM pairs WHERE NOT in_master GROUP BY partner_code_c, {sql_fold('warehouse_loc')}"""

PARTNER_MASTER_DUPLICATES_SQL = """SELECT partner_code, count(*) AS n_rows,
  list_sort(COALESCE(list(DISTINCT distributor_name) FILTER (WHERE distributor_name IS NOT NULL), [])) AS names,
  list_sort(COALESCE(list(DISTINCT mode_of_communication) FILTER (WHERE mode_of_communication IS NOT NULL), [])) AS modes
FROM partners WHERE partner_code IS NOT NULL GROUP BY partner_code HAVING count(*) >= 2"""

LOCATION_MASTER_DUPLICATES_SQL = f"""SELECT partner_code, {sql_fold('location')} AS location_key, count(*) AS n_rows,
  list_sort(list(DISTINCT location)) AS spellings
FROM locations WHERE partner_code IS NOT NULL AND location IS NOT NULL
GROUP BY partner_code, {sql_fold('location')} HAVING count(*) >= 2"""
