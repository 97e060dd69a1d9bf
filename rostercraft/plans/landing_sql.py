"""Reference SQL (DuckDB dialect) for format detection of landed files."""

from __future__ import annotations

_HEX = "hex(content)"
_NAME = "lower(file_name)"

DETECT_FORMAT_SQL = f"""
SELECT file_id,
  CASE WHEN octet_length(content) = 0 THEN NULL
       WHEN starts_with({_HEX}, '504B0304') THEN 'xlsx'
       WHEN starts_with({_HEX}, 'D0CF11E0A1B11AE1') THEN 'xls'
       WHEN ends_with({_NAME}, '.xlsx') THEN 'xlsx'
       WHEN ends_with({_NAME}, '.xls') THEN 'xls'
       WHEN ends_with({_NAME}, '.csv') THEN 'csv'
       WHEN regexp_matches({_HEX}, '^(..)*00') THEN NULL
       WHEN try(decode(content)) IS NOT NULL THEN 'csv' END AS format,
  CASE WHEN octet_length(content) = 0 THEN 'Empty file content received.'
       WHEN starts_with({_HEX}, '504B0304') OR starts_with({_HEX}, 'D0CF11E0A1B11AE1') THEN NULL
       WHEN coalesce(ends_with({_NAME}, '.xlsx') OR ends_with({_NAME}, '.xls') OR ends_with({_NAME}, '.csv'), false)
         THEN NULL
       WHEN regexp_matches({_HEX}, '^(..)*00') THEN 'Unsupported binary format detected (null bytes present).'
       WHEN try(decode(content)) IS NOT NULL THEN NULL
       ELSE 'Unsupported file type: format could not be detected.' END AS error
FROM landed_files"""
