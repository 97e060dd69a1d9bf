"""The declarative roster contract: canonical fields, header aliases and text constants.

A contract is a small, frozen, driver-side value. It never grows with the data: the
operators turn it into Spark ``Column`` expressions and literal maps, so it travels to
executors inside the plan rather than as a broadcast of data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# White space removed by trimming: the 29 code points that Python's ``str.isspace``
# accepts, i.e. U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.  U+200B (zero width space) is not in it.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set written as a Java regex character-class body.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Cell texts that file readers treat as missing (the empty string plus 18 tokens),
# compared exactly, case and spaces significant.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted date spellings in priority order: (number, layout).
# Y is four digits, m and d one or two; separators must match exactly.
DATE_FORMATS = (
    (1, "Y-m-d"),
    (2, "m/d/Y"),
    (3, "d/m/Y"),
    (4, "Y/m/d"),
    (5, "d-m-Y"),
    (6, "m-d-Y"),
)

# Only text of this shape, and not containing 0000, is tried against the formats.
DATE_SHAPE = r"^([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4})$"

# Rule patterns.  Identifiers: optional plus, ASCII digit groups joined by single
# underscores, and at least one non-zero digit.
POSITIVE_ID_PATTERN = r"^\+?[0-9]+(_[0-9]+)*$"
NONZERO_DIGIT_PATTERN = r"[1-9]"
EMAIL_PATTERN = r"^[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}$"
# Phones: optional plus, then 7 to 20 of: Unicode decimal digit, white space, - . ( )
PHONE_PATTERN = r"^\+?[\p{Nd}" + WHITESPACE_CLASS + r"\-\.\(\)]{7,20}$"


@dataclass(frozen=True)
class Field:
    """One canonical column of the contract.

    ``rule`` names what present values must be: ``positive_integer``, ``email_format``,
    ``phone_format`` or ``date_format``; without one, any value will do.
    """

    name: str
    aliases: tuple[str, ...] = ()
    required: bool = True
    rule: str | None = None


@dataclass(frozen=True)
class Contract:
    """Canonical fields in output order, with their header aliases.

    Every field must exist as a column; ``required`` says whether its *value* must be
    present.  ``message_order`` lists the fields in the order required-value messages
    are reported.  ``null_tokens`` are texts that a table to be validated uses for null,
    and ``date_formats`` the date spellings it may use, in priority order.
    """

    fields: tuple[Field, ...]
    message_order: tuple[str, ...] = field(default=())
    null_tokens: tuple[str, ...] = ()
    date_formats: tuple[tuple[int, str], ...] = DATE_FORMATS

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required_values(self) -> list[str]:
        order = list(self.message_order) or self.names
        req = {f.name for f in self.fields if f.required}
        return [n for n in order if n in req]

    def alias_map(self) -> dict[str, str]:
        """Normalized alias name -> canonical field."""
        out: dict[str, str] = {}
        for f in self.fields:
            for a in f.aliases:
                out[a] = f.name
        return out


# The bundled employee roster contract: seven columns, phone optional.  Aliases are
# matched after header normalization; a birth date and a row index map as the hire
# date and the employee id, as real-world exports name them.
EMPLOYEE = Contract(
    fields=(
        Field("employee_id", ("index", "user_id", "id", "emp_id", "employeeid"), rule="positive_integer"),
        Field("first_name", ("first",)),
        Field("last_name", ("last",)),
        Field("email", ("email_address",), rule="email_format"),
        Field("job_title", ("title", "role")),
        Field("phone_number", ("phone", "telephone", "cell"), required=False, rule="phone_format"),
        Field("hire_date", ("date_of_birth", "birth_date", "hired", "hired_date"), rule="date_format"),
    ),
    message_order=("employee_id", "first_name", "last_name", "email", "job_title", "hire_date"),
)

# Typed employee record: text fields, optional phone, date of hire.
EMPLOYEE_TEXT_FIELDS = ("employee_id", "first_name", "last_name", "email", "job_title")
FLAT_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "job_title",
    "phone_number",
    "hire_date",
)
