"""Jobs over the raw roster table (``roster_rows``): one row per landed data line.

Every public ``(spark, data_dir)`` function reads the whole table and returns a lazy
DataFrame; the DataFrame-level building blocks (``roster_lines``, ``roster_groups``,
``validated_groups``) are shared so each job is one plan with at most the one
dedup exchange.

Arrival order of lines is ``landed_at, export_id, line_no``; the first copy of a
group of equal lines is the earliest in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE, Contract
from rostercraft.functions.dates import date_attempts, date_format_number, parse_date_text
from rostercraft.functions.rules import email_ok, phone_ok, positive_id_ok, rules_pass
from rostercraft.functions.text import canonical_text, is_missing, ws_trim
from rostercraft.operators.headers import align_columns
from rostercraft.operators.records import flat_output, mapping_error, typed_columns
from rostercraft.operators.validation import (
    COPIES,
    ERRORS,
    annotate,
    dedup_first,
    summary_frame,
    write_counted,
    trim_columns,
)
from rostercraft.session import read_table

META = ("line_id", "export_id", "line_no", "landed_at")
ARRIVAL = ("landed_at", "export_id", "line_no", "line_id")
GROUP_META = ("first_line_id", "export_id", "line_no")


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in META]


def roster_lines(raw: DataFrame, contract: Contract = EMPLOYEE) -> DataFrame:
    """Raw lines with headers mapped onto the contract and data columns trimmed.

    Fails before any job when a required column is absent.
    """
    aligned = align_columns(raw, contract, keep=META)
    return trim_columns(aligned, data_columns(aligned))


def mapped_lines(raw: DataFrame, contract: Contract = EMPLOYEE) -> DataFrame:
    """Raw lines with mapped names and untrimmed values."""
    return align_columns(raw, contract, keep=META)


def roster_groups(lines: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Groups of copies (equal in every trimmed data column) with their first line."""
    data = [c for c in data_columns(lines) if c not in within]
    groups = dedup_first(lines, data, ARRIVAL, ("line_id", "export_id", "line_no"), within)
    return groups.withColumnRenamed("line_id", "first_line_id")


def validated_groups(raw: DataFrame, contract: Contract = EMPLOYEE) -> DataFrame:
    """Distinct lines annotated with ``errors`` (the validation of the whole table)."""
    return annotate(roster_groups(roster_lines(raw, contract)), contract)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_rows")


# ------------------------------------------------------------------ scalar views


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input line, trimmed, with mapped column names; repeats kept."""
    lines = roster_lines(_rows(spark, data_dir))
    return lines.select("line_id", *data_columns(lines))


def _per_line(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    """One row per distinct ``line_id``: equal ids are identical rows, so the
    hash-aggregated ``distinct`` of the derived columns collapses them."""
    lines = mapped_lines(_rows(spark, data_dir))
    return lines.select("line_id", *cols).distinct()


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, which canonical field is missing (null or blank after trimming)."""
    return _per_line(
        spark,
        data_dir,
        *[is_missing(F.col(f)).alias(f"missing_{f}") for f in EMPLOYEE.names],
    )


def canonical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, each canonical field trimmed, blank as null."""
    return _per_line(spark, data_dir, *[canonical_text(F.col(f)).alias(f) for f in EMPLOYEE.names])


def required_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the required fields whose value is missing, in contract order."""
    req = EMPLOYEE.required_values
    arr = F.array_compact(F.array(*[F.when(is_missing(F.col(f)), F.lit(f)) for f in req]))
    return _per_line(spark, data_dir, arr.alias("missing_fields"))


def line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the ordered list of validation messages."""
    lines = roster_lines(_rows(spark, data_dir))
    return annotate(lines).select("line_id", ERRORS).distinct()


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text with its parsed date and format number."""
    raw = _rows(spark, data_dir).select(F.col("date_of_birth").alias("raw_value"))
    values = raw.where(F.col("raw_value").isNotNull()).distinct()
    return values.select(
        "raw_value",
        parse_date_text(F.col("raw_value")).alias("parsed"),
        date_format_number(F.col("raw_value")).alias("date_format"),
    )


def _distinct_present(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    raw = _rows(spark, data_dir).select(ws_trim(F.col(column)).alias("value"))
    return raw.where(~is_missing(F.col("value"))).distinct()


def id_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct present employee ids with the positive-integer verdict."""
    v = _distinct_present(spark, data_dir, "emp_id")
    return v.select("value", positive_id_ok(F.col("value")).alias("valid"))


def email_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _distinct_present(spark, data_dir, "email")
    return v.select("value", email_ok(F.col("value")).alias("valid"))


def phone_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _distinct_present(spark, data_dir, "phone")
    return v.select("value", phone_ok(F.col("value")).alias("valid"))


def date_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _distinct_present(spark, data_dir, "date_of_birth")
    return v.select("value", parse_date_text(F.col("value")).isNotNull().alias("valid"))


# ------------------------------------------------------------------ dedup and validation


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of copies: first line id, copy count, trimmed data."""
    g = roster_groups(roster_lines(_rows(spark, data_dir)))
    return g.select("first_line_id", COPIES, *data_columns(g.drop(*GROUP_META, COPIES)))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed as copies of an earlier line (0 on empty input)."""
    g = roster_groups(roster_lines(_rows(spark, data_dir)))
    return g.agg(F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("long").alias("duplicates_removed"))


def _group_columns(df: DataFrame) -> list[str]:
    data = [c for c in df.columns if c not in (*GROUP_META, COPIES, ERRORS)]
    return [*GROUP_META, COPIES, *data]


def validate_roster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line with its first copy, copy count and error messages."""
    v = validated_groups(_rows(spark, data_dir))
    return v.select(*_group_columns(v), ERRORS)


def split_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_groups(_rows(spark, data_dir))
    return v.where(F.size(ERRORS) == 0).select(*_group_columns(v))


def split_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_groups(_rows(spark, data_dir))
    return v.where(F.size(ERRORS) > 0).select(
        *_group_columns(v), F.array_join(ERRORS, "; ").alias("validation_errors")
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_groups(_rows(spark, data_dir))
    return v.where(F.size(ERRORS) == 0).select("first_line_id", *typed_columns())


def mapping_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, unvalidated lines that cannot be typed, with the first reason."""
    g = roster_groups(roster_lines(_rows(spark, data_dir)))
    err = mapping_error()
    return g.select("first_line_id", err.alias("error")).where(F.col("error").isNotNull())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_groups(_rows(spark, data_dir))
    return summary_frame(v, F.when(F.size(ERRORS) == 0, mapping_error()))


def flat_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master roster's typed records flattened to the seven export columns."""
    return flat_output(read_table(spark, data_dir, "roster_master"))


# ------------------------------------------------------------------ reports


def errors_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined groups and their lines per (field, rule) of each message."""
    from rostercraft.functions.rules import message_rule

    v = validated_groups(_rows(spark, data_dir)).select(COPIES, F.explode(ERRORS).alias("msg"))
    field, rule = message_rule(F.col("msg"))
    return (
        v.select(field.alias("field"), rule.alias("rule"), COPIES)
        .groupBy("field", "rule")
        .agg(F.count(F.lit(1)).alias("groups"), F.sum(COPIES).cast("long").alias("lines"))
    )


def quality_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: lines, copies within the export, valid and invalid groups."""
    lines = roster_lines(_rows(spark, data_dir))
    groups = dedup_first(
        lines,
        [c for c in data_columns(lines)],
        ARRIVAL,
        ("line_id",),
        within=("export_id",),
    )
    per_export = annotate(groups).groupBy("export_id").agg(
        F.sum(COPIES).cast("long").alias("lines"),
        F.sum(F.col(COPIES) - 1).cast("long").alias("duplicates"),
        F.count_if(F.size(ERRORS) == 0).cast("long").alias("valid"),
        F.count_if(F.size(ERRORS) > 0).cast("long").alias("invalid"),
    )
    exports = read_table(spark, data_dir, "roster_exports").select(
        "export_id", F.lower(ws_trim(F.col("source_system"))).alias("source_system")
    )
    return per_export.join(exports, "export_id", "left").select(
        "export_id", "source_system", "lines", "duplicates", "valid", "invalid"
    )


def _export_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export id with its producing system, trimmed and lower-cased."""
    exports = read_table(spark, data_dir, "roster_exports")
    return exports.select("export_id", F.lower(ws_trim(F.col("source_system"))).alias("source_system"))


def quality_by_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producing system: exports, lines, copies within the system, valid and
    invalid distinct lines.

    Lines of exports absent from ``roster_exports`` fall under a null system.  Copies
    are counted within each system (a line re-sent by the same system is a copy; the
    same line from two systems counts once in each), so systems can be ranked by the
    share of their distinct lines that fail a rule.  Both aggregations are keyed on
    the system plus the whole line or the export, so a system holding most rows
    still spreads over many tasks; only per-export and per-group partial counts
    reach the final per-system step.
    """
    lines = roster_lines(_rows(spark, data_dir))
    systems = _export_systems(spark, data_dir)
    tagged = lines.join(systems, "export_id", "left")
    groups = tagged.groupBy("source_system", *data_columns(lines)).agg(F.count(F.lit(1)).alias(COPIES))
    ok = rules_pass({f: F.col(f) for f in EMPLOYEE.names})
    per_group = groups.groupBy("source_system").agg(
        F.sum(COPIES).cast("long").alias("lines"),
        (F.sum(COPIES) - F.count(F.lit(1))).cast("long").alias("duplicates"),
        F.count_if(ok).cast("long").alias("valid"),
        F.count_if(~ok).cast("long").alias("invalid"),
    )
    per_export = (
        lines.groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(systems, "export_id", "left")
        .groupBy("source_system")
        .agg(F.count(F.lit(1)).cast("long").alias("exports"))
    )
    joined = per_group.join(per_export, per_group["source_system"].eqNullSafe(per_export["source_system"]))
    return joined.select(
        per_group["source_system"], "exports", "lines", "duplicates", "valid", "invalid"
    )


def with_neighbours(exports: DataFrame) -> DataFrame:
    """Exports with the ids of the previous and the next one of their ``source_system``.

    Exports are lined up within each day, and then the days of a system, so that no task
    sorts all exports of one system.
    """
    order = ["exported_at", "export_id"]
    day = ["source_system", "day"]
    within = Window.partitionBy(*day).orderBy(*order)
    dated = exports.withColumn("day", F.to_date("exported_at")).select(
        "*", F.lag("export_id").over(within).alias("before"), F.lead("export_id").over(within).alias("after")
    )
    place = F.struct(*order)
    days = dated.groupBy(*day).agg(F.min(place)["export_id"].alias("first"), F.max(place)["export_id"].alias("last"))
    across = Window.partitionBy("source_system").orderBy("day")
    days = days.select(
        F.col("source_system").alias("system"),
        F.col("day").alias("date"),
        F.lag("last").over(across).alias("day_before"),
        F.lead("first").over(across).alias("day_after"),
    )
    same = F.col("source_system").eqNullSafe(F.col("system")) & F.col("day").eqNullSafe(F.col("date"))
    return dated.join(days, same).select(
        *exports.columns,
        F.coalesce("before", "day_before").alias("previous_export_id"),
        F.coalesce("after", "day_after").alias("next_export_id"),
    )


def full_export_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per full export, its employees against the previous full export of its system.

    An export carries an employee when one of its lines holds that trimmed employee
    id and the id passes the positive-integer rule (other fields do not matter: a
    bad email does not make a person leave).  Full exports of one producing system
    (trimmed, lower case) are ordered by export time, then id.  ``dropped`` counts
    ids the previous full export carried and this one does not, ``added`` the
    reverse; both are null for a system's first full export.

    Each (export, id) pair is read once and sent to two targets: its own export
    (``now``) and the next full export of its system (``before``).  One aggregation
    keyed on (target, id) then says whether the id is in the export, in the one
    before, or both, so no export is ever paired with every id of another and a
    repeated id is combined map-side.
    """
    exports = read_table(spark, data_dir, "roster_exports")
    full = exports.where(F.lower(ws_trim(F.col("export_kind"))) == "full").select(
        "export_id", F.lower(ws_trim(F.col("source_system"))).alias("source_system"), "exported_at"
    )
    chain = with_neighbours(full)
    lines = roster_lines(_rows(spark, data_dir))
    pairs = (
        lines.where(positive_id_ok(F.col("employee_id")))
        .select("export_id", "employee_id")
        .join(chain.select("export_id", "next_export_id"), "export_id")
    )
    targets = F.array(
        F.struct(F.col("export_id").alias("target"), F.lit(True).alias("now")),
        F.struct(F.col("next_export_id").alias("target"), F.lit(False).alias("now")),
    )
    sent = pairs.select("employee_id", F.explode(targets).alias("t")).where(F.col("t.target").isNotNull())
    per_id = sent.groupBy(F.col("t.target").alias("export_id"), "employee_id").agg(
        F.bool_or(F.col("t.now")).alias("now"), F.bool_or(~F.col("t.now")).alias("before")
    )
    counts = per_id.groupBy("export_id").agg(
        F.count_if(F.col("now")).cast("long").alias("employees"),
        F.count_if(F.col("before") & ~F.col("now")).cast("long").alias("dropped"),
        F.count_if(F.col("now") & ~F.col("before")).cast("long").alias("added"),
    )
    first = F.col("previous_export_id").isNull()
    return chain.join(counts, "export_id", "left").select(
        "export_id",
        "source_system",
        "exported_at",
        "previous_export_id",
        F.coalesce("employees", F.lit(0)).cast("long").alias("employees"),
        F.when(~first, F.coalesce("dropped", F.lit(0))).cast("long").alias("dropped"),
        F.when(~first, F.coalesce("added", F.lit(0))).cast("long").alias("added"),
    )


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export id that ``roster_exports`` does not know: its lines, distinct lines
    and landing window.

    Such lines still go through cleaning (they rank below known exports when the
    latest record is picked), so this report is where a missing export row shows up.
    A left anti join against the export ids, then two chained aggregations (per line
    id, then per export id) with no join back, so a null export id is reported too.
    """
    lines = roster_lines(_rows(spark, data_dir))
    known = read_table(spark, data_dir, "roster_exports").select("export_id")
    orphans = lines.join(known, "export_id", "left_anti")
    per_line = orphans.groupBy("export_id", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    return per_line.groupBy("export_id").agg(
        F.sum("n").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids held by two or more clean groups."""
    v = validated_groups(_rows(spark, data_dir)).where(F.size(ERRORS) == 0)
    typed = v.select(COPIES, *typed_columns())
    fields = [c for c in typed.columns if c != COPIES]
    per_record = typed.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("g"), F.sum(COPIES).alias("c")
    )
    return (
        per_record.groupBy("employee_id")
        .agg(
            F.sum("g").cast("long").alias("groups"),
            F.count(F.lit(1)).cast("long").alias("records"),
            F.sum("c").cast("long").alias("lines"),
        )
        .where(F.col("groups") >= 2)
    )


COMPARED = ("first_name", "last_name", "email", "job_title", "phone_number", "hire_date")


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee id and field, how many distinct values clean records hold (>= 2)."""
    v = validated_groups(_rows(spark, data_dir)).where(F.size(ERRORS) == 0)
    typed = v.select(*typed_columns())
    pairs = typed.select(
        "employee_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                    for f in COMPARED
                ]
            )
        ).alias("p"),
    ).select("employee_id", "p.field", "p.value")
    distinct_values = pairs.distinct()
    return (
        distinct_values.groupBy("employee_id", "field")
        .agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per date format number: 1-6, 0 when present but unparsable, null when missing."""
    raw = _rows(spark, data_dir).select(F.col("date_of_birth").alias("d"))
    fmt = F.when(is_missing(F.col("d")), F.lit(None).cast("int")).otherwise(
        F.coalesce(date_format_number(F.col("d")), F.lit(0))
    )
    return raw.select(fmt.alias("date_format")).groupBy("date_format").agg(
        F.count(F.lit(1)).cast("long").alias("lines")
    )


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct date texts whose day and month could be read the other way round.

    Only year-last text is ambiguous: a slash date read month first (format 2) that
    also reads day first (format 3) as another date, or a dash date read day first
    (format 5) that also reads month first (format 6).  Year-last text never fits a
    year-first format, so the first reading of such text is the parsed date.
    """
    t = _rows(spark, data_dir).select(ws_trim(F.col("date_of_birth")).alias("value"))
    values = t.where(F.col("value").isNotNull()).distinct()
    att = dict(date_attempts(F.col("value"), trimmed=True))
    slash = att[2].isNotNull() & att[3].isNotNull() & (att[2] != att[3])
    dash = att[5].isNotNull() & att[6].isNotNull() & (att[5] != att[6])
    out = values.select(
        "value",
        F.when(slash, att[2]).when(dash, att[5]).alias("parsed"),
        F.when(slash, att[3]).when(dash, att[6]).alias("alternative"),
    )
    return out.where(F.col("parsed").isNotNull())


# ------------------------------------------------------------------ column profiles


def _raw_cells(raw: DataFrame) -> DataFrame:
    """(column_name, value) for every data cell of the raw table, one pass."""
    cols = data_columns(raw)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return raw.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def _every_column(raw: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts per data column, with zeros for the columns of a table without rows."""
    columns = raw.sparkSession.createDataFrame([(c,) for c in data_columns(raw)], "column_name string")
    return columns.join(counts, "column_name", "left").fillna(0)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw data column: cells, nulls, blanks, padded values and distinct trimmed values.

    Two aggregation levels: by (column, trimmed value) first, so the value counts are
    combined map-side, then by column.
    """
    cells = _raw_cells(_rows(spark, data_dir))
    t = ws_trim(F.col("value"))
    per_value = cells.select(
        "column_name",
        t.alias("t"),
        F.col("value").isNull().alias("is_null"),
        (F.col("value").isNotNull() & (t == F.lit(""))).alias("is_blank"),
        (F.col("value").isNotNull() & (t != F.lit("")) & (t != F.col("value"))).alias("is_padded"),
    ).groupBy("column_name", "t").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("is_null").alias("nulls"),
        F.count_if("is_blank").alias("blanks"),
        F.count_if("is_padded").alias("padded"),
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("cells").cast("long").alias("cells"),
        F.sum("nulls").cast("long").alias("nulls"),
        F.sum("blanks").cast("long").alias("blanks"),
        F.sum("padded").cast("long").alias("padded"),
        F.count_if(F.col("t").isNotNull() & (F.col("t") != F.lit(""))).cast("long").alias("distinct_values"),
    )
    return _every_column(_rows(spark, data_dir), profile)


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw data column, an estimate of its distinct trimmed present values, one pass."""
    cells = _raw_cells(_rows(spark, data_dir))
    t = F.nullif(ws_trim(F.col("value")), F.lit(""))
    estimates = cells.groupBy("column_name").agg(
        F.approx_count_distinct(t, rsd=DISTINCT_RSD).cast("double").alias("distinct_estimate")
    )
    return _every_column(_rows(spark, data_dir), estimates)


# ------------------------------------------------------------------ the batch job


class CleanRun:
    """Outputs of one cleaning run over a raw roster table, read from its written groups."""

    def __init__(self, annotated: DataFrame, summary: DataFrame):
        self.annotated = annotated
        self.summary = summary

    @property
    def clean(self) -> DataFrame:
        ok = self.annotated.where(F.size(ERRORS) == 0)
        return flat_output(ok.select(*typed_columns()))

    @property
    def quarantine(self) -> DataFrame:
        bad = self.annotated.where(F.size(ERRORS) > 0)
        return bad.select(*_group_columns(bad), F.array_join(ERRORS, "; ").alias("validation_errors"))


def clean_roster(raw: DataFrame, out_dir: str | None = None, contract: Contract = EMPLOYEE) -> CleanRun:
    """Map, check, trim, dedup, validate, split and type a raw roster table.

    Fails before reading rows when a required column is absent.  The annotated groups are
    written once, to a new folder under the session's shared one; the counts of the summary
    are taken while they are written, and the other outputs read them.  With ``out_dir`` the
    outputs are written there: ``clean`` as CSV, ``quarantine`` as CSV with joined messages,
    ``summary`` as a one-row CSV.
    """
    import os

    from rostercraft.session import fresh_dir
    from rostercraft.sources.sinks import write_csv

    groups = fresh_dir(raw.sparkSession, "roster-groups")
    untyped = F.when(F.size(ERRORS) == 0, mapping_error())
    run = CleanRun(*write_counted(validated_groups(raw, contract), groups, untyped))
    if out_dir is not None:
        write_csv(run.clean, os.path.join(out_dir, "clean"))
        write_csv(run.quarantine, os.path.join(out_dir, "quarantine"))
        write_csv(run.summary, os.path.join(out_dir, "summary"))
    return run


def clean_roster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; writes its three outputs and returns the cleaned rows."""
    from rostercraft.session import fresh_dir

    run = clean_roster(_rows(spark, data_dir), fresh_dir(spark, "roster"))
    return run.clean


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows as a CSV folder and return that folder read back."""
    import os

    from rostercraft.contract import FLAT_COLUMNS
    from rostercraft.session import fresh_dir
    from rostercraft.sources.sinks import read_csv_folder, write_csv

    out = os.path.join(fresh_dir(spark, "export"), "clean")
    clean = flat_output(
        validated_groups(_rows(spark, data_dir)).where(F.size(ERRORS) == 0).select(*typed_columns())
    )
    write_csv(clean, out)
    return read_csv_folder(spark, out, list(FLAT_COLUMNS))
