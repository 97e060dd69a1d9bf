"""Merged people, settled dates and re-sent exports against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from rostercraft.contract import WHITESPACE
from rostercraft.plans import overlap, people, settled_dates
from rostercraft.plans.master import MASTER_COLUMNS, commit_master, read_master

MASTER = (
    "employee_id string, first_name string, last_name string, email string, job_title string, phone_number string, "
    "hire_date date, updated_at timestamp, export_id long"
)
LINES = (
    "line_id long, export_id long, line_no long, landed_at timestamp, emp_id string, user_id string, first_name string, "
    "last_name string, sex string, email string, phone string, date_of_birth string, job_title string"
)
DAY = dt.datetime(2026, 3, 1)


def slow_people(rows: list[tuple]) -> set[tuple]:
    def signs(r):
        first, last, email, phone = ((r[i] or "").strip(WHITESPACE) or None for i in (1, 2, 3, 5))
        return email and "".join(c.lower() if c < "\x7f" else c for c in email), first and last and (first, last), phone, r[6]

    group = {r[0]: {r[0]} for r in rows}
    for a, b in combinations(rows, 2):
        if sum(x is not None and x == y for x, y in zip(signs(a), signs(b))) >= 3 and group[a[0]] is not group[b[0]]:
            group[a[0]] |= group[b[0]]
            for member in group[a[0]]:
                group[member] = group[a[0]]
    oldest = dt.datetime(1, 1, 1)
    best = {id(g): min((r for r in rows if r[0] in g), key=lambda r: (oldest - (r[7] or oldest), r[0])) for g in group.values()}
    return {(*best[id(g)], tuple(sorted(g))) for g in group.values()}


def test_people(spark, tmp_path):
    chosen = random.Random(4)
    pick = lambda *values: chosen.choice(values)
    rows = [
        (
            f"{n:03}", pick("Ann", "Bo ", "Bo", "", None), pick("Lee", "Ray"), pick("a@b.co", "A@b.co", "Éa@b.co", "éa@b.co", " ", None),
            "Clerk", pick("1", "2", "3", None), pick(dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3), None),
            pick(None, DAY, DAY + dt.timedelta(hours=1)), n,
        )
        for n in range(60)
    ]
    rows += [(f"c{n:02}", f"F{n // 2}", "L", f"x{(n + 1) // 2}@b.co", "T", "7", dt.date(2021, 1, 1), DAY, 1) for n in range(30)]
    master = spark.createDataFrame(rows, MASTER)
    commit_master(master, str(tmp_path / "master"))
    found = people.merge_people(read_master(spark, str(tmp_path / "master")), str(tmp_path / "master"), str(tmp_path / "run"))
    expected = slow_people(rows)
    assert {(*tuple(r)[:-1], tuple(r["employee_ids"])) for r in found.collect()} == expected
    assert read_master(spark, str(tmp_path / "master")).count() == len(expected)
    absorbed = {r["employee_id"]: r["merged_into"] for r in spark.read.parquet(str(tmp_path / "run" / "absorbed")).collect()}
    assert absorbed == {i: r[0] for r in expected for i in r[-1] if i != r[0]}
    assert people.one_row_per_person(spark.createDataFrame([], MASTER).select(*MASTER_COLUMNS))[0].count() == 0


def slow_date(text: str) -> tuple[dt.date | None, dt.date | None]:
    """Both readings of a date; only those with slashes have the month first."""
    if text[:4] == "2020":
        return dt.date(*map(int, text.split("-"))), None
    first, second, year = (int(x) for x in text.replace("/", "-").split("-"))
    orders = ((first, second), (second, first)) if "/" in text else ((second, first), (first, second))
    read = [dt.date(year, month, day) if month <= 12 else None for month, day in orders]
    if read[0] is None or read[0] == read[1]:
        return read[0] or read[1], None
    return read[0], read[1]


def test_settled_dates(spark, tmp_path):
    chosen = random.Random(9)
    days = ("03/04/2020", "04/03/2020", "03-04-2020", "13/04/2020", "25-04-2020", "04/04/2020", "11/12/2020")
    rows = [
        (n, 1, n, DAY, str(n + 1), chosen.choice(("u1", "u2", "u3", " u3", "u4", "u5", "", None)), "A", "B", None, "a@b.co", None, d, "T")
        for n in range(60)
        for d in [chosen.choice((*days, "2020-3-4", "2020-4-3") if n % 3 == 0 else days)]
    ]
    sure: dict[str, set] = {}
    read = {r[0]: slow_date(r[11]) for r in rows}
    for n, (date, other) in read.items():
        if other is None:
            sure.setdefault((rows[n][5] or "").strip(), set()).add(date)
    expected = {}
    for n, (date, other) in read.items():
        account = (rows[n][5] or "").strip()
        known = sure.get(account, set()) if account else set()
        status = "sure" if other is None else "open"
        if other and (date in known) != (other in known):
            status = "confirmed" if date in known else "corrected"
        expected[n] = (other if status == "corrected" else date, status)
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "roster_rows.parquet"))
    found = settled_dates.settle_ambiguous_dates(spark, str(tmp_path)).collect()
    assert {r["first_line_id"]: (r["hire_date"], r["date_status"]) for r in found} == expected
    assert {s for _, s in expected.values()} == {"sure", "open", "confirmed", "corrected"}


def test_overlap(spark, tmp_path):
    """Seventy exports over three days, some re-sent, all with a blank line."""
    chosen = random.Random(2)
    exports = [(n * 7 % 71, DAY + dt.timedelta(hours=chosen.randrange(60))) for n in range(70)]
    contents = {}
    for n, (export, _) in enumerate(exports):
        lines = [chosen.choice(("a", "b ", "")) + str(chosen.randrange(90)) if chosen.random() < 0.9 else None for _ in range(12)] if n % 2 else []
        contents[export] = [*lines, None] if n != 8 else ["only"]
        if n % 9 == 5:
            contents[export] = [f"\t{x}" if x else x for x in contents[exports[n - 4][0]]] * 2
    contents[999] = ["only"]
    rows = [(i, e, i, DAY, x, *[None] * 8) for e, lines in contents.items() for i, x in enumerate(lines)]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "roster_rows.parquet"))
    spark.createDataFrame(exports, "export_id long, landed_at timestamp").write.parquet(str(tmp_path / "roster_exports.parquet"))
    sets = {e: {x and x.strip() for x in lines} for e, lines in contents.items()}
    order = [e for e, _ in sorted(exports, key=lambda x: (x[1], x[0]))]
    expected = set()
    for at, export in enumerate(order):
        shared = [len(sets[export] & sets[e]) for e in order[:at]]
        if any(shared):
            expected.add((export, order[shared.index(max(shared))], len(sets[export]), max(shared)))
    assert {tuple(r) for r in overlap.export_overlap(spark, str(tmp_path)).collect()} == expected
