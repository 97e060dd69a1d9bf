"""Reference SQL (DuckDB dialect) for the jobs of :mod:`rostercraft.plans.accounts`."""

from __future__ import annotations

from rostercraft.plans.roster_sql import CHECKED_LINES, FIELDS

_RECORD = FIELDS[1:]
_OLDEST_FIRST = "exported_at NULLS FIRST, export_id, line_no, line_id"
_LATEST_FIRST = "exported_at DESC NULLS LAST, export_id DESC, line_no DESC, line_id DESC"
_OWNED = "user_id IS NOT NULL AND user_id <> ''"

_CLEAN = f"""{CHECKED_LINES},
clean AS (
  SELECT a.* EXCLUDE (phone_number, hire_date, hire_parsed), nullif(a.phone_number, '') AS phone_number,
    a.hire_parsed AS hire_date, timezone('UTC', e.exported_at) AS exported_at
  FROM annotated a LEFT JOIN roster_exports e ON a.export_id = e.export_id
  WHERE len(a.errors) = 0
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_LATEST_FIRST}) AS place FROM clean WHERE {_OWNED}
  ) WHERE place = 1
)"""

EMPLOYEE_ID_CROSSWALK_SQL = f"""WITH {_CLEAN}
SELECT c.user_id, c.employee_id, count(*) AS lines, any_value(l.employee_id) AS current_employee_id
FROM clean c JOIN latest l ON c.user_id = l.user_id
GROUP BY c.user_id, c.employee_id"""


def _failed(field: str) -> str:
    return f"len(list_filter(g.errors, lambda m: starts_with(m, '''{field}'' '))) > 0"


_OWN = {f: f"g.{f}" for f in FIELDS} | {"phone_number": "nullif(g.phone_number, '')", "hire_date": "g.hire_parsed"}

REPAIR_QUARANTINE_SQL = f"""WITH {_CLEAN}
SELECT g.first_line_id, g.user_id,
  {", ".join(f"CASE WHEN {_failed(f)} THEN l.{f} ELSE {_OWN[f]} END AS {f}" for f in FIELDS)},
  list_filter([{", ".join(f"CASE WHEN {_failed(f)} THEN '{f}' END" for f in FIELDS)}], lambda x: x IS NOT NULL)
    AS repaired_fields
FROM groups g JOIN latest l ON g.user_id = l.user_id
WHERE len(g.errors) > 0"""

EMPLOYEE_HISTORY_SQL = f"""WITH {_CLEAN},
followed AS (
  SELECT *, ({", ".join(_RECORD)}) AS record,
    lag(({", ".join(_RECORD)})) OVER w AS previous, row_number() OVER w AS place
  FROM clean WINDOW w AS (PARTITION BY employee_id ORDER BY {_OLDEST_FIRST})
),
versions AS (SELECT * FROM followed WHERE place = 1 OR record IS DISTINCT FROM previous)
SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY {_OLDEST_FIRST}) AS version,
  {", ".join(_RECORD)}, export_id, exported_at,
  CASE WHEN place = 1 THEN [] ELSE list_filter(
    [{", ".join(f"CASE WHEN record[{n}] IS DISTINCT FROM previous[{n}] THEN '{f}' END" for n, f in enumerate(_RECORD, 1))}],
    lambda x: x IS NOT NULL) END AS changed_fields,
  row_number() OVER (PARTITION BY employee_id, {", ".join(_RECORD)} ORDER BY {_OLDEST_FIRST}) > 1 AS returned
FROM versions"""
