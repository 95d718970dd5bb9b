"""Reference SQL (DuckDB dialect) for the validation jobs, used by the tests.

Each constant states what one job returns, over views named like the input
tables. The shared fragments spell out the same cast grammar as
``feedgate.functions.casts`` in a second engine.
"""

from __future__ import annotations

_INT = "[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?$"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_long(c: str) -> str:
    return (f"(CASE WHEN {c} = '' THEN 0::BIGINT "
            f"WHEN regexp_full_match({c}, '{_INT}') THEN TRY_CAST({c} AS BIGINT) END)")


def sql_double(c: str) -> str:
    return (f"(CASE WHEN {c} = '' THEN 0.0::DOUBLE "
            f"WHEN regexp_full_match({c}, '{_DEC}') AND isfinite(TRY_CAST({c} AS DOUBLE)) "
            f"THEN TRY_CAST({c} AS DOUBLE) END)")


def _sql_ts_parts(c: str, pattern: str, y: int, m: int, d: int, time: bool) -> str:
    def part(n: int) -> str:
        return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '{pattern}', {n}), '') AS INTEGER), 0)"

    hh, mi, ss = (part(4), part(5), part(6)) if time else ("0", "0", "0")
    frac = f"COALESCE(TRY_CAST(rpad(regexp_extract({c}, '{pattern}', 7), 6, '0') AS BIGINT), 0)" if time else "0"
    date_text = (f"lpad({part(y)}::VARCHAR, 4, '0') || '-' || lpad({part(m)}::VARCHAR, 2, '0') "
                 f"|| '-' || lpad({part(d)}::VARCHAR, 2, '0')")
    micros = f"({hh}::BIGINT * 3600000000 + {mi}::BIGINT * 60000000 + {ss}::BIGINT * 1000000 + {frac})"
    return (f"(CASE WHEN {part(y)} BETWEEN 1753 AND 9999 AND {hh} <= 23 AND {mi} <= 59 AND {ss} <= 59 "
            f"THEN try_strptime({date_text}, '%Y-%m-%d') + to_microseconds({micros}) END)")


def sql_timestamp(c: str) -> str:
    return (
        f"(CASE WHEN {c} = '' THEN TIMESTAMP '1900-01-01 00:00:00' "
        f"WHEN regexp_full_match({c}, '{_ISO}') THEN {_sql_ts_parts(c, _ISO, 1, 2, 3, True)} "
        f"WHEN regexp_full_match({c}, '{_COMPACT}') THEN {_sql_ts_parts(c, _COMPACT, 1, 2, 3, False)} "
        f"WHEN regexp_full_match({c}, '{_DASH}') THEN {_sql_ts_parts(c, _DASH, 3, 1, 2, False)} "
        f"WHEN regexp_full_match({c}, '{_SLASH}') THEN {_sql_ts_parts(c, _SLASH, 3, 1, 2, False)} END)"
    )


def sql_fold(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


def sql_key(c: str) -> str:
    return f"COALESCE({sql_long(c)}::VARCHAR, {sql_fold(c)})"


def sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


STAGING = "invoice_no, invoice_dt, cust_name, warehouse_loc, qty, price_amt, partner_code"
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in STAGING.split(", "))
AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"

TYPED_CTE = f"""typed AS (
  SELECT {STAGING},
    {sql_long('invoice_no')} AS invoice_no_c,
    {sql_timestamp('invoice_dt')} AS invoice_dt_c,
    {sql_long('qty')} AS qty_c,
    {sql_double('price_amt')} AS price_amt_c,
    {sql_long('partner_code')} AS partner_code_c,
    {sql_key('invoice_no')} AS key
  FROM staged_invoices
)"""

MEANS_CTE = """means AS (
  SELECT (sum(qty_c) // count(qty_c))::BIGINT AS avg_qty, avg(price_amt_c) AS avg_price FROM typed
)"""

RANKED_CTE = f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY invoice_dt_c DESC NULLS LAST, {_ORDER}) AS rn,
         count(*) OVER (PARTITION BY key) AS n_rows
  FROM typed
)"""

_WITH_ALL = f"WITH {TYPED_CTE}, {RANKED_CTE}"

COLUMN_MEANS_SQL = f"WITH {TYPED_CTE}, {MEANS_CTE} SELECT avg_qty, avg_price FROM means"

SAFE_CAST_INTEGERS_SQL = f"""WITH {TYPED_CTE}
SELECT invoice_no, qty, partner_code, invoice_no_c, qty_c, partner_code_c FROM typed"""

SAFE_CAST_FLOATS_SQL = f"WITH {TYPED_CTE} SELECT price_amt, price_amt_c FROM typed"

SAFE_CAST_TIMESTAMPS_SQL = f"WITH {TYPED_CTE} SELECT invoice_dt, invoice_dt_c FROM typed"

CANONICAL_KEY_SQL = f"SELECT DISTINCT invoice_no, {sql_key('invoice_no')} AS key FROM staged_invoices"

CHECK_FUTURE_DATE_SQL = f"""WITH {TYPED_CTE}
SELECT {STAGING}, invoice_dt_c FROM typed WHERE invoice_dt_c > {AS_OF}"""

CHECK_ABOVE_MEAN_SQL = f"""WITH {TYPED_CTE}, {MEANS_CTE}, flags AS (
  SELECT {STAGING},
    COALESCE(price_amt <> '' AND price_amt_c > avg_price, false) AS price_high,
    COALESCE(qty <> '' AND qty_c > avg_qty, false) AS qty_high
  FROM typed CROSS JOIN means)
SELECT * FROM flags WHERE price_high OR qty_high"""

LATEST_PER_KEY_SQL = f"{_WITH_ALL} SELECT key, {STAGING}, n_rows FROM ranked WHERE rn = 1"

SUPERSEDED_ROWS_SQL = f"{_WITH_ALL} SELECT key, {STAGING} FROM ranked WHERE rn > 1"

CHECK_IN_MASTER_SQL = f"""SELECT s.cust_name, count(*) AS n_rows,
  EXISTS (SELECT 1 FROM partners p WHERE {sql_fold('p.distributor_name')} = {sql_fold('s.cust_name')}) AS in_master
FROM staged_invoices s WHERE s.cust_name IS NOT NULL GROUP BY s.cust_name"""

CHECK_PAIR_IN_MASTER_SQL = f"""WITH {TYPED_CTE}
SELECT t.partner_code, t.warehouse_loc, t.partner_code_c, count(*) AS n_rows,
  EXISTS (SELECT 1 FROM locations l WHERE l.partner_code = t.partner_code_c
          AND {sql_fold('l.location')} = {sql_fold('t.warehouse_loc')}) AS in_master
FROM typed t WHERE t.partner_code_c IS NOT NULL AND t.warehouse_loc IS NOT NULL
GROUP BY t.partner_code, t.warehouse_loc, t.partner_code_c"""

_WIDTHS = (("invoice_no", 100), ("invoice_dt", 100), ("cust_name", 1000), ("warehouse_loc", 1000),
           ("qty", 100), ("price_amt", 100), ("partner_code", 100))

ENFORCE_STRING_SCHEMA_SQL = f"""SELECT * FROM (
  SELECT {STAGING}, list_filter([{", ".join(
      f"CASE WHEN length({c}) > {w} THEN '{c}' END" for c, w in _WIDTHS)}], lambda x: x IS NOT NULL) AS over_width
  FROM staged_invoices) WHERE len(over_width) > 0"""

_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
_TOKEN_LIST = ", ".join(f"'{t}'" for t in _TOKENS)

NULL_MARKERS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}" for c in STAGING.split(", ")
) + " FROM staged_invoices"

TRIM_CELLS_SQL = "SELECT " + ", ".join(
    f"{sql_strip(c)} AS {c}" for c in STAGING.split(", ")) + " FROM staged_invoices"
