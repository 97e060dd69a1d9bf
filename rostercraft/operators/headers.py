"""Header alignment: normalize names, map aliases onto the contract, check structure.

Two forms of the same rules:

* For a table with one schema (``df.columns``) the mapping is resolved on the driver
  from the schema alone, with no Spark job, and applied with one ``toDF``.
* For many files with differing headers, the header is an ``array<string>`` column
  and the mapping is a pure Spark expression over that array, evaluated per file on
  the executors.  No header list is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostercraft.contract import EMPLOYEE, Contract
from rostercraft.functions.text import normalize_name, normalize_name_py


class MissingColumnsError(ValueError):
    """A table lacks required canonical columns; validation cannot start."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(missing_columns_message(self.missing))


def missing_columns_message(missing: Sequence[str]) -> str:
    listed = ", ".join(f"'{m}'" for m in missing)
    return f"DataFrame is missing required column(s): [{listed}]. Validation cannot continue."


# ---------------------------------------------------------------- driver-side form


def map_names(names: Sequence[object], contract: Contract = EMPLOYEE) -> list[str]:
    """Mapped names for one header, in the same order.

    Pass 1: a name that already is a field claims it.  Pass 2, left to right: an
    alias claims its field if still free.  Then a name used by an earlier column
    gets ``_1``, ``_2``, ... so the result has no repeats.
    """
    normalized = [normalize_name_py(n) for n in names]
    fields = set(contract.names)
    aliases = contract.alias_map()
    claimed = {n for n in normalized if n in fields}
    first = []
    for n in normalized:
        if n in fields:
            first.append(n)
        elif n in aliases and aliases[n] not in claimed:
            claimed.add(aliases[n])
            first.append(aliases[n])
        else:
            first.append(n)
    used: set[str] = set()
    out = []
    for n in first:
        name = n
        if name in used:
            k = 1
            while f"{n}_{k}" in used:
                k += 1
            name = f"{n}_{k}"
        used.add(name)
        out.append(name)
    return out


def missing_fields(mapped: Sequence[str], contract: Contract = EMPLOYEE) -> list[str]:
    present = {m.strip().lower() for m in mapped}
    return [f for f in contract.names if f not in present]


def align_columns(df: DataFrame, contract: Contract = EMPLOYEE, keep: Sequence[str] = ()) -> DataFrame:
    """Rename a table's columns onto the contract and fail before any job if a
    required column is absent.  Columns named in ``keep`` (metadata) keep their name."""
    names = [c for c in df.columns if c not in keep]
    mapped = dict(zip(names, map_names(names, contract)))
    missing = missing_fields(list(mapped.values()), contract)
    if missing:
        raise MissingColumnsError(missing)
    return df.toDF(*[mapped.get(c, c) for c in df.columns])


# ---------------------------------------------------------------- array form


def normalize_header(header: Column) -> Column:
    """Normalized names of a header array, element by element."""
    return F.transform(header, normalize_name)


def _alias_lookup(contract: Contract) -> Column:
    items = sorted(contract.alias_map().items())
    return F.create_map(*[F.lit(x) for kv in items for x in kv])


def map_header(normalized: Column, contract: Contract = EMPLOYEE) -> Column:
    """Mapped names of a normalized header array (same rules as :func:`map_names`)."""
    fields = F.array(*[F.lit(f) for f in contract.names])
    lookup = _alias_lookup(contract)

    def claim(name: Column, i: Column) -> Column:
        target = F.element_at(lookup, name)
        earlier = F.slice(normalized, 1, i)  # positions before i (i is 0-based)
        wins = (
            target.isNotNull()
            & ~F.array_contains(normalized, target)
            & ~F.exists(earlier, lambda x: F.coalesce(F.element_at(lookup, x) == target, F.lit(False)))
        )
        return F.when(F.array_contains(fields, name), name).when(
            F.coalesce(wins, F.lit(False)), target
        ).otherwise(name)

    first = F.transform(normalized, lambda name, i: claim(name, i))

    def add(acc: Column, name: Column) -> Column:
        k = F.filter(
            F.sequence(F.lit(1), F.size(acc) + 1),
            lambda k: ~F.array_contains(acc, F.concat(name, F.lit("_"), k.cast("string"))),
        )[0]
        fresh = F.when(
            F.array_contains(acc, name), F.concat(name, F.lit("_"), k.cast("string"))
        ).otherwise(name)
        return F.concat(acc, F.array(fresh))

    return F.aggregate(first, F.array().cast("array<string>"), add)


def missing_header_fields(mapped: Column, contract: Contract = EMPLOYEE) -> Column:
    """Canonical fields (contract order) that no mapped name equals."""
    lowered = F.transform(mapped, lambda x: F.lower(F.trim(x)))
    return F.filter(
        F.array(*[F.lit(f) for f in contract.names]), lambda f: ~F.array_contains(lowered, f)
    )


def missing_header_message(missing: Column) -> Column:
    listed = F.array_join(F.transform(missing, lambda m: F.concat(F.lit("'"), m, F.lit("'"))), ", ")
    return F.concat(
        F.lit("DataFrame is missing required column(s): ["),
        listed,
        F.lit("]. Validation cannot continue."),
    )
