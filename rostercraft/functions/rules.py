"""Validation rules and their messages as Spark column expressions.

Every rule is a built-in expression (``rlike``, ``when``), so the whole validation
step stays inside whole-stage code generation with no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostercraft.contract import (
    EMAIL_PATTERN,
    EMPLOYEE,
    NONZERO_DIGIT_PATTERN,
    PHONE_PATTERN,
    POSITIVE_ID_PATTERN,
    Contract,
    Field,
)
from rostercraft.functions.dates import parse_date_text
from rostercraft.functions.text import is_empty


def positive_id_ok(t: Column) -> Column:
    """Positive integer text: ``+7``, ``007``, ``1_000`` pass; ``0``, ``-3``, ``1.0`` fail."""
    return t.rlike(POSITIVE_ID_PATTERN) & t.rlike(NONZERO_DIGIT_PATTERN)


def email_ok(t: Column) -> Column:
    return t.rlike(EMAIL_PATTERN)


def phone_ok(t: Column) -> Column:
    return t.rlike(PHONE_PATTERN)


def _quoted(t: Column) -> Column:
    return F.concat(F.lit("'"), t, F.lit("'"))


def required_message(field: str) -> str:
    return f"'{field}' is required but missing or empty."


# What the message of a failed value rule says after the field's name and before the value.
FAILURES = {
    "positive_integer": " must be a positive integer, got: ",
    "email_format": " is invalid: ",
    "phone_format": " is invalid: ",
    "date_format": " is not a valid date: ",
}


def value_checks(
    values: Mapping[str, Column], dates: Mapping[str, Column], contract: Contract
) -> list[tuple[Field, Column]]:
    """The contract's fields that have a rule, each with whether its value passes.

    ``dates`` holds the dates of fields that are parsed already.
    """

    def passes(field: Field) -> Column:
        value = values[field.name]
        if field.rule == "positive_integer":
            return positive_id_ok(value)
        if field.rule == "email_format":
            return email_ok(value)
        if field.rule == "phone_format":
            return phone_ok(value)
        if field.rule == "date_format":
            parsed = dates.get(field.name)
            if parsed is None:
                parsed = parse_date_text(value, trimmed=True, formats=contract.date_formats)
            return parsed.isNotNull()
        raise ValueError(f"field '{field.name}' has an unknown rule: {field.rule}")

    return [(f, F.coalesce(passes(f), F.lit(False))) for f in contract.fields if f.rule]


def error_messages(
    values: Mapping[str, Column],
    dates: Mapping[str, Column] = MappingProxyType({}),
    contract: Contract = EMPLOYEE,
) -> Column:
    """Ordered ``array<string>`` of every failed rule; empty when the row is valid.

    ``values`` maps each canonical field to its already trimmed text, so a value is
    missing exactly when it is null or empty.  Required-value
    messages come first in contract order, then the value rules for present values
    only, so a field yields at most one message.  ``dates`` holds the dates of fields
    that are parsed already.
    """
    msgs = [F.when(is_empty(values[name]), F.lit(required_message(name))) for name in contract.required_values]
    for field, ok in value_checks(values, dates, contract):
        value = values[field.name]
        message = F.concat(F.lit(f"'{field.name}'{FAILURES[field.rule]}"), _quoted(value), F.lit("."))
        msgs.append(F.when(~is_empty(value) & ~ok, message))
    # array_compact would have all rules interpreted, as it has no generated code
    return F.array_except(F.array(*msgs), F.array(F.lit(None).cast("string")))


def rules_pass(values: Mapping[str, Column], contract: Contract = EMPLOYEE) -> Column:
    """True exactly when :func:`error_messages` is empty, without building messages.

    A plain boolean conjunction, so a job that only needs the verdict evaluates no
    string concatenation.
    """
    ok = F.lit(True)
    for name in contract.required_values:
        ok = ok & ~is_empty(values[name])
    for field, passed in value_checks(values, {}, contract):
        ok = ok & (is_empty(values[field.name]) | passed)
    return ok


def message_rule(msg: Column, contract: Contract = EMPLOYEE) -> tuple[Column, Column]:
    """(field, rule) of one message produced by :func:`error_messages`."""
    name = F.regexp_extract(msg, r"^'([^']*)'", 1)
    rule = F.when(msg.endswith("is required but missing or empty."), F.lit("required"))
    for field in contract.fields:
        if field.rule:
            rule = rule.when(msg.startswith(f"'{field.name}'{FAILURES[field.rule]}"), F.lit(field.rule))
    return name, rule
