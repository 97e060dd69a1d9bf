"""Each roster and master job equals its reference SQL, row for row, on real tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from rostercraft.plans import master, roster
from rostercraft.plans import roster_sql as S

CASES = {
    "trim_strings": (roster.trim_strings, S.TRIMMED_LINES_SQL),
    "missing_flags": (roster.missing_flags, S.MISSING_FLAGS_SQL),
    "canonical_values": (roster.canonical_values, S.CANONICAL_VALUES_SQL),
    "parsed_dates": (roster.parsed_dates, S.PARSED_DATES_SQL),
    "required_missing": (roster.required_missing, S.REQUIRED_MISSING_SQL),
    "id_rule": (roster.id_rule, S.ID_RULE_SQL),
    "email_rule": (roster.email_rule, S.EMAIL_RULE_SQL),
    "phone_rule": (roster.phone_rule, S.PHONE_RULE_SQL),
    "date_rule": (roster.date_rule, S.DATE_RULE_SQL),
    "line_errors": (roster.line_errors, S.LINE_ERRORS_SQL),
    "dedup_rows": (roster.dedup_rows, S.DEDUP_ROWS_SQL),
    "duplicate_count": (roster.duplicate_count, S.DUPLICATE_COUNT_SQL),
    "validate_roster_table": (roster.validate_roster_table, S.VALIDATED_GROUPS_SQL),
    "split_clean": (roster.split_clean, S.CLEAN_GROUPS_SQL),
    "split_quarantine": (roster.split_quarantine, S.QUARANTINE_GROUPS_SQL),
    "typed_records": (roster.typed_records, S.TYPED_RECORDS_SQL),
    "mapping_failures": (roster.mapping_failures, S.MAPPING_FAILURES_SQL),
    "flat_master": (roster.flat_master, S.FLAT_MASTER_SQL),
    "run_summary": (roster.run_summary, S.RUN_SUMMARY_SQL),
    "clean_roster_table": (roster.clean_roster_table, S.CLEAN_ROSTER_SQL),
    "write_clean_csv": (roster.write_clean_csv, S.CLEAN_ROSTER_SQL),
    "errors_by_rule": (roster.errors_by_rule, S.ERRORS_BY_RULE_SQL),
    "quality_by_export": (roster.quality_by_export, S.QUALITY_BY_EXPORT_SQL),
    "quality_by_source_system": (roster.quality_by_source_system, S.QUALITY_BY_SOURCE_SYSTEM_SQL),
    "full_export_turnover": (roster.full_export_turnover, S.FULL_EXPORT_TURNOVER_SQL),
    "orphan_lines": (roster.orphan_lines, S.ORPHAN_LINES_SQL),
    "duplicate_employee_ids": (roster.duplicate_employee_ids, S.DUPLICATE_EMPLOYEE_IDS_SQL),
    "conflicting_records": (roster.conflicting_records, S.CONFLICTING_RECORDS_SQL),
    "date_format_profile": (roster.date_format_profile, S.DATE_FORMAT_PROFILE_SQL),
    "ambiguous_dates": (roster.ambiguous_dates, S.AMBIGUOUS_DATES_SQL),
    "column_profile": (roster.column_profile, S.COLUMN_PROFILE_SQL),
    "latest_employee_records": (master.latest_employee_records, S.LATEST_RECORDS_SQL),
    "upsert_roster_master": (master.upsert_roster_master, S.UPSERT_MASTER_SQL),
    "master_changes": (master.master_changes, S.MASTER_CHANGES_SQL),
    "validate_master": (master.validate_master, S.VALIDATE_MASTER_SQL),
    "master_drift": (master.master_drift, S.MASTER_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)
