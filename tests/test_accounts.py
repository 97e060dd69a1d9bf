"""Jobs that follow accounts and employees across exports, against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from rostercraft.plans import accounts
from rostercraft.plans import accounts_sql as S

CASES = {
    "employee_id_crosswalk": (accounts.employee_id_crosswalk, S.EMPLOYEE_ID_CROSSWALK_SQL),
    "repair_quarantine": (accounts.repair_quarantine, S.REPAIR_QUARANTINE_SQL),
    "employee_history": (accounts.employee_history, S.EMPLOYEE_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    rows = job(spark, small_dir)
    assert not rows.isEmpty()
    assert_same(rows, duck(small_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_history_does_not_depend_on_blocks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(accounts, "BLOCK_LINES", 3)
    assert_same(accounts.employee_history(spark, small_dir), duck(small_dir), S.EMPLOYEE_HISTORY_SQL)
