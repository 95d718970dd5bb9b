"""Reference SQL (DuckDB dialect) for the landing-folder listing jobs, used by the tests."""

from __future__ import annotations

_NAME = "regexp_extract(path, '([^/]*)$', 1)"

_SCANNED = f"""SELECT path, {_NAME} AS file_name, modified_at, length FROM landing_files
WHERE length > 0 AND NOT starts_with({_NAME}, '_') AND NOT starts_with({_NAME}, '.')"""

SCAN_LANDING_FILES_SQL = f"""SELECT path, file_name, 'SFTP' AS channel, modified_at, length FROM ({_SCANNED})"""

CLASSIFY_FILES_SQL = f"""SELECT path, file_name,
  CASE WHEN ends_with(lower(file_name), '.csv') OR ends_with(lower(file_name), '.txt') THEN 'delimited'
       WHEN ends_with(lower(file_name), '.xlsx') THEN 'workbook' ELSE 'unsupported' END AS kind
FROM ({_SCANNED})"""

DERIVE_TABLE_NAMES_SQL = f"""SELECT path, file_name,
  'raw_' || regexp_replace(split_part(file_name, '.', 1), '[^\\p{{L}}\\p{{Nd}}_]+', '_', 'g') AS table_name
FROM ({_SCANNED})"""
