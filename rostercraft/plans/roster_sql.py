"""Reference SQL (DuckDB dialect) for the roster-table jobs, used to check them.

Each constant computes, over tables registered as views under their own names, the
same rows as the Spark job of the same name in :mod:`rostercraft.plans.roster` or
:mod:`rostercraft.plans.master`.  The SQL is written independently of the Spark plans:
window functions instead of aggregations for the first copy, ``strptime`` instead
of Spark date patterns, RE2 instead of Java regular expressions.
"""

from __future__ import annotations

# White space set of trimming as an RE2 class body (29 code points).
_WS = r"\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _missing(t: str) -> str:
    """``t`` is already trimmed."""
    return f"({t} IS NULL OR {t} = '')"


# (format number, strptime layout, full-match shape) in priority order.
_DATE_FORMATS = (
    (1, "%Y-%m-%d", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
    (2, "%m/%d/%Y", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
    (3, "%d/%m/%Y", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
    (4, "%Y/%m/%d", "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"),
    (5, "%d-%m-%Y", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"),
    (6, "%m-%d-%Y", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"),
)
_SHAPE = "([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4})"


def _attempt(t: str, layout: str, shape: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{shape}') THEN try_strptime({t}, '{layout}')::DATE END"


def _date(t: str) -> str:
    tries = ", ".join(_attempt(t, layout, shape) for _, layout, shape in _DATE_FORMATS)
    return f"(CASE WHEN regexp_full_match({t}, '{_SHAPE}') AND NOT contains({t}, '0000') THEN coalesce({tries}) END)"


def _date_format(t: str) -> str:
    whens = " ".join(
        f"WHEN ({_attempt(t, layout, shape)}) IS NOT NULL THEN {n}" for n, layout, shape in _DATE_FORMATS
    )
    return f"(CASE WHEN regexp_full_match({t}, '{_SHAPE}') AND NOT contains({t}, '0000') THEN (CASE {whens} END) END)"


def _id_ok(t: str) -> str:
    return rf"(regexp_full_match({t}, '\+?[0-9]+(_[0-9]+)*') AND regexp_matches({t}, '[1-9]'))"


def _email_ok(t: str) -> str:
    return rf"regexp_full_match({t}, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{{2,}}')"


def _phone_ok(t: str) -> str:
    return rf"regexp_full_match({t}, '\+?[\p{{Nd}}{_WS}\-\.\(\)]{{7,20}}')"


FIELDS = ("employee_id", "first_name", "last_name", "email", "job_title", "phone_number", "hire_date")
_REQUIRED = ("employee_id", "first_name", "last_name", "email", "job_title", "hire_date")
_DATA = ("employee_id", "user_id", "first_name", "last_name", "sex", "email", "phone_number", "hire_date", "job_title")
_RAW = {
    "employee_id": "emp_id",
    "user_id": "user_id",
    "first_name": "first_name",
    "last_name": "last_name",
    "sex": "sex",
    "email": "email",
    "phone_number": "phone",
    "hire_date": "date_of_birth",
    "job_title": "job_title",
}


def _errors(date_expr: str = "hire_parsed", date_text: str = "hire_date") -> str:
    parts = [f"CASE WHEN {_missing(f)} THEN '''{f}'' is required but missing or empty.' END" for f in _REQUIRED]
    parts.append(
        f"CASE WHEN NOT {_missing('employee_id')} AND NOT {_id_ok('employee_id')} "
        "THEN '''employee_id'' must be a positive integer, got: ''' || employee_id || '''.' END"
    )
    parts.append(
        f"CASE WHEN NOT {_missing('email')} AND NOT {_email_ok('email')} "
        "THEN '''email'' is invalid: ''' || email || '''.' END"
    )
    parts.append(
        f"CASE WHEN NOT {_missing('phone_number')} AND NOT {_phone_ok('phone_number')} "
        "THEN '''phone_number'' is invalid: ''' || phone_number || '''.' END"
    )
    parts.append(
        f"CASE WHEN NOT {_missing(date_text)} AND {date_expr} IS NULL "
        f"THEN '''hire_date'' is not a valid date: ''' || {date_text} || '''.' END"
    )
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


_DATA_LIST = ", ".join(_DATA)

# Shared CTEs: trimmed lines, parsed date, messages, first copy of each group.
CHECKED_LINES = f"""
lines AS (
  SELECT line_id, export_id, line_no, landed_at,
    {", ".join(f"{_trim(_RAW[c])} AS {c}" for c in _DATA)}
  FROM roster_rows
),
checked AS (
  SELECT *, {_date("hire_date")} AS hire_parsed FROM lines
),
annotated AS (
  SELECT *, {_errors()} AS errors FROM checked
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_DATA_LIST} ORDER BY landed_at, export_id, line_no, line_id) AS rn,
    count(*) OVER (PARTITION BY {_DATA_LIST}) AS copies
  FROM annotated
),
groups AS (
  SELECT line_id AS first_line_id, export_id, line_no, copies, {_DATA_LIST}, hire_parsed, errors
  FROM ranked WHERE rn = 1
)"""

TRIMMED_LINES_SQL = f"WITH {CHECKED_LINES} SELECT line_id, {_DATA_LIST} FROM lines"

MISSING_FLAGS_SQL = f"""WITH {CHECKED_LINES}
SELECT DISTINCT line_id, {", ".join(f"{_missing(f)} AS missing_{f}" for f in FIELDS)} FROM lines"""

CANONICAL_VALUES_SQL = f"""WITH {CHECKED_LINES}
SELECT DISTINCT line_id, {", ".join(f"nullif({f}, '') AS {f}" for f in FIELDS)} FROM lines"""

REQUIRED_MISSING_SQL = f"""WITH {CHECKED_LINES}
SELECT DISTINCT line_id,
  list_filter([{", ".join(f"CASE WHEN {_missing(f)} THEN '{f}' END" for f in _REQUIRED)}], lambda x: x IS NOT NULL)
    AS missing_fields
FROM lines"""

PARSED_DATES_SQL = f"""
SELECT raw_value, {_date(_trim("raw_value"))} AS parsed, {_date_format(_trim("raw_value"))}::INTEGER AS date_format
FROM (SELECT DISTINCT date_of_birth AS raw_value FROM roster_rows WHERE date_of_birth IS NOT NULL)"""


def _distinct_rule(raw: str, ok: str) -> str:
    return f"""
SELECT value, {ok} AS valid
FROM (SELECT DISTINCT {_trim(raw)} AS value FROM roster_rows)
WHERE NOT {_missing("value")}"""


ID_RULE_SQL = _distinct_rule("emp_id", _id_ok("value"))
EMAIL_RULE_SQL = _distinct_rule("email", _email_ok("value"))
PHONE_RULE_SQL = _distinct_rule("phone", _phone_ok("value"))
DATE_RULE_SQL = _distinct_rule("date_of_birth", f"{_date('value')} IS NOT NULL")

LINE_ERRORS_SQL = f"WITH {CHECKED_LINES} SELECT DISTINCT line_id, errors FROM annotated"

DEDUP_ROWS_SQL = f"WITH {CHECKED_LINES} SELECT first_line_id, copies, {_DATA_LIST} FROM groups"

DUPLICATE_COUNT_SQL = f"""WITH {CHECKED_LINES}
SELECT CAST((SELECT count(*) FROM roster_rows) - (SELECT count(*) FROM groups) AS BIGINT) AS duplicates_removed"""

_GROUP_COLS = f"first_line_id, export_id, line_no, copies, {_DATA_LIST}"

VALIDATED_GROUPS_SQL = f"WITH {CHECKED_LINES} SELECT {_GROUP_COLS}, errors FROM groups"

CLEAN_GROUPS_SQL = f"WITH {CHECKED_LINES} SELECT {_GROUP_COLS} FROM groups WHERE len(errors) = 0"

QUARANTINE_GROUPS_SQL = f"""WITH {CHECKED_LINES}
SELECT {_GROUP_COLS}, array_to_string(errors, '; ') AS validation_errors FROM groups WHERE len(errors) > 0"""

TYPED_RECORDS_SQL = f"""WITH {CHECKED_LINES}
SELECT first_line_id, employee_id, first_name, last_name, email, job_title,
  nullif(phone_number, '') AS phone_number, hire_parsed AS hire_date
FROM groups WHERE len(errors) = 0"""

_MAPPING_ERROR = (
    "CASE "
    + " ".join(f"WHEN {_missing(f)} THEN '''{f}'' is missing or empty in row.'" for f in _REQUIRED)
    + " WHEN hire_parsed IS NULL THEN 'Cannot parse date from value: ''' || hire_date || ''''"
    + " END"
)

MAPPING_FAILURES_SQL = f"""WITH {CHECKED_LINES}
SELECT first_line_id, error FROM (SELECT first_line_id, {_MAPPING_ERROR} AS error FROM groups)
WHERE error IS NOT NULL"""

FLAT_MASTER_SQL = """
SELECT employee_id, first_name, last_name, email, job_title, phone_number,
  strftime(hire_date, '%Y-%m-%d') AS hire_date
FROM roster_master"""

RUN_SUMMARY_SQL = f"""WITH {CHECKED_LINES}
SELECT
  CAST((SELECT count(*) FROM roster_rows) AS BIGINT) AS total_records,
  CAST(count(*) FILTER (WHERE len(errors) = 0) AS BIGINT) AS valid_records,
  CAST(count(*) FILTER (WHERE len(errors) > 0) AS BIGINT) AS invalid_records,
  CAST((SELECT count(*) FROM roster_rows) - count(*) AS BIGINT) AS duplicates_removed
FROM groups"""

CLEAN_ROSTER_SQL = f"""WITH {CHECKED_LINES}
SELECT employee_id, first_name, last_name, email, job_title, nullif(phone_number, '') AS phone_number,
  strftime(hire_parsed, '%Y-%m-%d') AS hire_date
FROM groups WHERE len(errors) = 0"""

ERRORS_BY_RULE_SQL = f"""WITH {CHECKED_LINES},
msgs AS (SELECT copies, unnest(errors) AS msg FROM groups)
SELECT regexp_extract(msg, '^''([^'']*)''', 1) AS field,
  CASE WHEN ends_with(msg, 'is required but missing or empty.') THEN 'required'
       WHEN contains(msg, 'must be a positive integer') THEN 'positive_integer'
       WHEN starts_with(msg, '''email'' is invalid') THEN 'email_format'
       WHEN starts_with(msg, '''phone_number'' is invalid') THEN 'phone_format'
       WHEN starts_with(msg, '''hire_date'' is not a valid date') THEN 'date_format' END AS rule,
  CAST(count(*) AS BIGINT) AS groups, CAST(sum(copies) AS BIGINT) AS lines
FROM msgs GROUP BY ALL"""

_DATA_NO_EXPORT = _DATA_LIST

QUALITY_BY_EXPORT_SQL = f"""WITH {CHECKED_LINES},
per_export AS (
  SELECT export_id, errors,
    row_number() OVER (PARTITION BY export_id, {_DATA_LIST} ORDER BY landed_at, line_no, line_id) AS rn
  FROM annotated
),
stats AS (
  SELECT export_id, count(*) AS lines, count(*) FILTER (WHERE rn > 1) AS duplicates,
    count(*) FILTER (WHERE rn = 1 AND len(errors) = 0) AS valid,
    count(*) FILTER (WHERE rn = 1 AND len(errors) > 0) AS invalid
  FROM per_export GROUP BY export_id
)
SELECT s.export_id, lower({_trim("e.source_system")}) AS source_system,
  CAST(lines AS BIGINT) AS lines, CAST(duplicates AS BIGINT) AS duplicates,
  CAST(valid AS BIGINT) AS valid, CAST(invalid AS BIGINT) AS invalid
FROM stats s LEFT JOIN roster_exports e ON s.export_id = e.export_id"""

_SYSTEMS = f"""
systems AS (SELECT export_id, lower({_trim("source_system")}) AS source_system FROM roster_exports)"""

QUALITY_BY_SOURCE_SYSTEM_SQL = f"""WITH {CHECKED_LINES}, {_SYSTEMS},
in_system AS (
  SELECT s.source_system, {_DATA_LIST}, count(*) AS copies, bool_and(len(a.errors) = 0) AS ok
  FROM annotated a LEFT JOIN systems s ON a.export_id = s.export_id
  GROUP BY s.source_system, {_DATA_LIST}
),
stats AS (
  SELECT source_system, sum(copies) AS lines, sum(copies) - count(*) AS duplicates,
    count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid
  FROM in_system GROUP BY source_system
),
exports AS (
  SELECT s.source_system, count(DISTINCT l.export_id) AS exports
  FROM lines l LEFT JOIN systems s ON l.export_id = s.export_id GROUP BY s.source_system
)
SELECT st.source_system, e.exports, st.lines, st.duplicates, st.valid, st.invalid
FROM stats st JOIN exports e ON st.source_system IS NOT DISTINCT FROM e.source_system"""

FULL_EXPORT_TURNOVER_SQL = f"""WITH {CHECKED_LINES},
full_exports AS (
  SELECT export_id, lower({_trim("source_system")}) AS source_system, exported_at
  FROM roster_exports WHERE lower({_trim("export_kind")}) = 'full'
),
chain AS (
  SELECT *, lag(export_id) OVER (PARTITION BY source_system ORDER BY exported_at, export_id) AS previous_export_id
  FROM full_exports
),
carried AS (
  SELECT DISTINCT export_id, employee_id FROM lines
  WHERE export_id IN (SELECT export_id FROM full_exports) AND {_id_ok("employee_id")}
)
SELECT ch.export_id, ch.source_system, timezone('UTC', ch.exported_at) AS exported_at, ch.previous_export_id,
  (SELECT count(*) FROM carried c WHERE c.export_id = ch.export_id) AS employees,
  CASE WHEN ch.previous_export_id IS NOT NULL THEN (
    SELECT count(*) FROM (
      SELECT employee_id FROM carried p WHERE p.export_id = ch.previous_export_id
      EXCEPT SELECT employee_id FROM carried c WHERE c.export_id = ch.export_id)) END AS dropped,
  CASE WHEN ch.previous_export_id IS NOT NULL THEN (
    SELECT count(*) FROM (
      SELECT employee_id FROM carried c WHERE c.export_id = ch.export_id
      EXCEPT SELECT employee_id FROM carried p WHERE p.export_id = ch.previous_export_id)) END AS added
FROM chain ch"""

ORPHAN_LINES_SQL = """
SELECT export_id, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
  timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM roster_rows r
WHERE NOT EXISTS (SELECT 1 FROM roster_exports e WHERE e.export_id = r.export_id)
GROUP BY export_id"""

_TYPED_CLEAN = f"""typed AS (
  SELECT copies, employee_id, first_name, last_name, email, job_title,
    nullif(phone_number, '') AS phone_number, hire_parsed AS hire_date
  FROM groups WHERE len(errors) = 0
)"""

DUPLICATE_EMPLOYEE_IDS_SQL = f"""WITH {CHECKED_LINES}, {_TYPED_CLEAN}
SELECT employee_id, CAST(count(*) AS BIGINT) AS groups,
  CAST(count(DISTINCT (first_name, last_name, email, job_title, phone_number, hire_date)) AS BIGINT) AS records,
  CAST(sum(copies) AS BIGINT) AS lines
FROM typed GROUP BY employee_id HAVING count(*) >= 2"""

_COMPARED = ("first_name", "last_name", "email", "job_title", "phone_number", "hire_date")

CONFLICTING_RECORDS_SQL = f"""WITH {CHECKED_LINES}, {_TYPED_CLEAN},
pairs AS (
  {" UNION ALL ".join(f"SELECT employee_id, '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM typed" for f in _COMPARED)}
)
SELECT employee_id, field, CAST(count(DISTINCT coalesce(value, chr(0) || 'null')) AS BIGINT) AS distinct_values
FROM pairs GROUP BY employee_id, field HAVING count(DISTINCT coalesce(value, chr(0) || 'null')) >= 2"""

DATE_FORMAT_PROFILE_SQL = f"""
SELECT date_format, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT CASE WHEN {_missing("t")} THEN NULL ELSE coalesce({_date_format("t")}, 0) END::INTEGER AS date_format
  FROM (SELECT {_trim("date_of_birth")} AS t FROM roster_rows)
) GROUP BY date_format"""

AMBIGUOUS_DATES_SQL = f"""
SELECT value, parsed, alternative FROM (
  SELECT value, {_date("value")} AS parsed,
    CASE {_date_format("value")}
      WHEN 2 THEN try_strptime(value, '%d/%m/%Y')::DATE
      WHEN 5 THEN try_strptime(value, '%m-%d-%Y')::DATE END AS alternative
  FROM (SELECT DISTINCT {_trim("date_of_birth")} AS value FROM roster_rows WHERE date_of_birth IS NOT NULL)
) WHERE alternative IS NOT NULL AND alternative <> parsed"""

_RAW_COLUMNS = ("emp_id", "user_id", "first_name", "last_name", "sex", "email", "phone", "date_of_birth", "job_title")

COLUMN_PROFILE_SQL = f"""
WITH cells AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v, {_trim(c)} AS t FROM roster_rows" for c in _RAW_COLUMNS)}
)
SELECT column_name, CAST(count(*) AS BIGINT) AS cells,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND t = '') AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND t <> '' AND t <> v) AS BIGINT) AS padded,
  CAST(count(DISTINCT CASE WHEN t <> '' THEN t END) AS BIGINT) AS distinct_values
FROM cells GROUP BY column_name"""

# ------------------------------------------------------------------ master roster

_LATEST = f"""
latest AS (
  SELECT employee_id, first_name, last_name, email, job_title, phone_number, hire_date, export_id, exported_at
  FROM (
    SELECT a.employee_id, a.first_name, a.last_name, a.email, a.job_title,
      nullif(a.phone_number, '') AS phone_number, a.hire_parsed AS hire_date, a.export_id,
      timezone('UTC', e.exported_at) AS exported_at,
      row_number() OVER (PARTITION BY a.employee_id
        ORDER BY (e.exported_at IS NOT NULL) DESC, e.exported_at DESC, a.export_id DESC, a.line_no DESC, a.line_id DESC) AS rn
    FROM annotated a LEFT JOIN roster_exports e ON a.export_id = e.export_id
    WHERE len(a.errors) = 0
  ) WHERE rn = 1
)"""

LATEST_RECORDS_SQL = f"WITH {CHECKED_LINES}, {_LATEST} SELECT * FROM latest"

_MERGE = f"""
merge AS (
  SELECT m.employee_id AS m_id, n.employee_id AS n_id,
    m.first_name AS m_first_name, n.first_name AS n_first_name,
    m.last_name AS m_last_name, n.last_name AS n_last_name,
    m.email AS m_email, n.email AS n_email,
    m.job_title AS m_job_title, n.job_title AS n_job_title,
    m.phone_number AS m_phone_number, n.phone_number AS n_phone_number,
    m.hire_date AS m_hire_date, n.hire_date AS n_hire_date,
    timezone('UTC', m.updated_at) AS m_updated_at, m.export_id AS m_export_id,
    n.exported_at AS n_exported_at, n.export_id AS n_export_id,
    list_filter([{", ".join(f"CASE WHEN m.{f} IS DISTINCT FROM n.{f} THEN '{f}' END" for f in _COMPARED)}],
      lambda x: x IS NOT NULL) AS diff
  FROM roster_master m FULL OUTER JOIN latest n ON m.employee_id = n.employee_id
),
decided AS (
  SELECT *, CASE WHEN m_id IS NULL THEN 'insert'
    WHEN n_id IS NOT NULL AND n_exported_at IS NOT NULL AND n_exported_at > m_updated_at AND len(diff) > 0
      THEN 'update' END AS change
  FROM merge
)"""

UPSERT_MASTER_SQL = f"""WITH {CHECKED_LINES}, {_LATEST}, {_MERGE}
SELECT coalesce(m_id, n_id) AS employee_id,
  {", ".join(f"CASE WHEN change IS NOT NULL THEN n_{f} ELSE m_{f} END AS {f}" for f in _COMPARED)},
  CASE WHEN change IS NOT NULL THEN n_exported_at ELSE m_updated_at END AS updated_at,
  CASE WHEN change IS NOT NULL THEN n_export_id ELSE m_export_id END AS export_id
FROM decided"""

MASTER_CHANGES_SQL = f"""WITH {CHECKED_LINES}, {_LATEST}, {_MERGE}
SELECT coalesce(m_id, n_id) AS employee_id, change,
  CASE WHEN change = 'insert' THEN []::VARCHAR[] ELSE diff END AS changed_fields
FROM decided WHERE change IS NOT NULL"""

MASTER_DRIFT_SQL = f"""WITH {CHECKED_LINES}, {_LATEST}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS compared,
  count(*) FILTER (WHERE m.{f} IS DISTINCT FROM n.{f}) AS differing
FROM roster_master m JOIN latest n ON m.employee_id = n.employee_id"""
    for f in _COMPARED
)

_MASTER_TRIMMED = f"""
m AS (
  SELECT employee_id AS raw_id, {_trim("employee_id")} AS employee_id, {_trim("first_name")} AS first_name,
    {_trim("last_name")} AS last_name, {_trim("email")} AS email, {_trim("job_title")} AS job_title,
    {_trim("phone_number")} AS phone_number, strftime(hire_date, '%Y-%m-%d') AS hire_date,
    hire_date AS hire_parsed
  FROM roster_master
)"""

VALIDATE_MASTER_SQL = f"""WITH {_MASTER_TRIMMED}
SELECT raw_id AS employee_id, errors FROM (SELECT raw_id, {_errors()} AS errors FROM m) WHERE len(errors) > 0"""

# ------------------------------------------------------------------ stream results

INCREMENTAL_ROSTER_SQL = f"""WITH {CHECKED_LINES}
SELECT first_line_id, employee_id, first_name, last_name, email, job_title, nullif(phone_number, '') AS phone_number,
  strftime(hire_parsed, '%Y-%m-%d') AS hire_date
FROM groups WHERE len(errors) = 0"""

STREAMING_RUN_SUMMARY_SQL = f"""WITH {CHECKED_LINES}
SELECT date_trunc('hour', timezone('UTC', landed_at)) AS hour,
  CAST(count(*) AS BIGINT) AS total_records,
  CAST(count(*) FILTER (WHERE rn = 1 AND len(errors) = 0) AS BIGINT) AS valid_records,
  CAST(count(*) FILTER (WHERE rn = 1 AND len(errors) > 0) AS BIGINT) AS invalid_records,
  CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS duplicates_removed
FROM ranked GROUP BY 1"""
