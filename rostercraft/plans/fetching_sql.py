"""Reference SQL (DuckDB dialect) for the URL screening and fetch jobs.

The fetch is stated declaratively over the recorded answers: the first successful
attempt within the attempt budget, else the budget's last attempt.
"""

from __future__ import annotations

_OK = "(a.status BETWEEN 200 AND 399)"
_DISPOSITION = r"""nullif(regexp_extract(a.content_disposition, 'filename=["'']?([^"'';\s]+)', 1), '')"""
_ACCEPTED = "coalesce(starts_with(url, 'http://') OR starts_with(url, 'https://'), false)"

URL_CHECK_SQL = f"""
SELECT request_id, url, {_ACCEPTED} AS accepted,
  CASE WHEN NOT {_ACCEPTED} THEN 'Invalid URL scheme: ''' || coalesce(url, 'None') || '''' END AS error
FROM fetch_requests"""

DISPOSITION_FILENAME_SQL = f"""
SELECT DISTINCT request_id, attempt, {_DISPOSITION} AS file_name
FROM fetch_attempts a WHERE content_disposition IS NOT NULL"""

MAX_ATTEMPTS = 4

FETCH_MANIFEST_SQL = f"""
WITH req AS (
  SELECT request_id, url, {_ACCEPTED} AS accepted FROM fetch_requests
),
att AS (
  SELECT DISTINCT request_id, attempt, status, error, content_disposition, file_id
  FROM fetch_attempts WHERE attempt <= {MAX_ATTEMPTS}
),
first_ok AS (
  SELECT request_id, min(attempt) AS ok_at FROM att WHERE status BETWEEN 200 AND 399 GROUP BY request_id
),
made AS (
  SELECT r.request_id, r.url, r.accepted,
    CASE WHEN NOT r.accepted THEN 0 ELSE coalesce(f.ok_at, {MAX_ATTEMPTS}) END AS attempts
  FROM req r LEFT JOIN first_ok f ON r.request_id = f.request_id
)
SELECT m.request_id, m.url, CAST(m.attempts AS INTEGER) AS attempts, CAST(a.status AS INTEGER) AS status,
  CASE WHEN {_OK} THEN a.file_id END AS file_id,
  CASE WHEN {_OK} THEN {_DISPOSITION} END AS file_name,
  CASE WHEN NOT m.accepted THEN 'Invalid URL scheme: ''' || coalesce(m.url, 'None') || ''''
       WHEN {_OK} THEN NULL
       ELSE 'Failed to download file from ''' || m.url || ''' after {MAX_ATTEMPTS} attempt(s). Last error: '
         || coalesce(a.error, 'no recorded answer') END AS error
FROM made m LEFT JOIN att a ON a.request_id = m.request_id AND a.attempt = m.attempts"""
