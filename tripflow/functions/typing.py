"""Typing of raw text cells, with NULL for anything unreadable.

Trip files arrive as text, so every job starts by turning text cells into
typed values. The rules here never raise, whatever the session's ANSI
setting: unreadable text, empty text and NULL all give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Characters stripped from both ends of a text cell.
WHITE_SPACE = " \t\n\r\f\u000b"
DIGITS = "0123456789"
# What is left of a yyyy-MM-dd HH:mm:ss text once its digits are removed.
DEFAULT_TIMESTAMP_SEPARATORS = "-- ::"

_INTEGRAL_TYPES = {"tinyint", "byte", "smallint", "short", "int", "integer", "bigint", "long"}
_FRACTIONAL_TYPES = {"float", "real", "double"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Integer when the stripped text is an optional sign and digits within range, else NULL.

    Only signs and digits may appear; a cast alone would drop control
    characters around them. ``try_cast`` rejects misplaced signs and gives NULL
    on overflow, whatever the session's ANSI setting.
    """
    text = strip(c)
    return F.when(F.translate(text, DIGITS + "+-", "") == "", text.try_cast(type_name))


def parse_decimal(c: Column | str, type_name: str = "double") -> Column:
    """Floating-point number when the stripped text is a plain decimal number, else NULL.

    Only signs, digits and points may appear, which rules out exponents,
    ``NaN``, ``Infinity`` and type suffixes that a cast would accept; the
    cast then rejects misplaced signs and points. No regular expression runs.
    """
    text = strip(c)
    return F.when(F.translate(text, DIGITS + ".+-", "") == "", text.try_cast(type_name))


def normalize_pattern(pattern: str) -> str:
    """A datetime pattern with the week-based year ``Y`` read as the calendar year ``y``.

    Patterns written with ``YYYY`` mean the calendar year; Spark rejects the
    week-based year for parsing. Quoted literal text is left alone.
    """
    out, quoted = [], False
    for ch in pattern:
        if ch == "'":
            quoted = not quoted
        out.append("y" if ch == "Y" and not quoted else ch)
    return "".join(out)


def parse_timestamp(c: Column | str, pattern: str = DEFAULT_TIMESTAMP_PATTERN, strip_text: bool = True) -> Column:
    """Timestamp when the text matches ``pattern`` exactly and names a real time, else NULL.

    The text is read as wall-clock time in the session time zone. Parsing is
    strict: fields must have the pattern's widths, and invalid dates give NULL.
    """
    text = strip(c) if strip_text else _col(c)
    pattern = normalize_pattern(pattern)
    if pattern == DEFAULT_TIMESTAMP_PATTERN:
        # fixed layout: check the separators' places, then let the cast check the calendar
        layout = (
            (F.length(text) == 19)
            & (F.translate(text, DIGITS, "") == DEFAULT_TIMESTAMP_SEPARATORS)
            & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
            & (F.substring(text, 11, 1) == " ") & (F.substring(text, 14, 1) == ":")
            & (F.substring(text, 17, 1) == ":")
        )
        return F.when(layout, text.try_cast("timestamp"))
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_date(c: Column | str, pattern: str = "yyyy-MM-dd", strip_text: bool = True) -> Column:
    """Date when the text matches ``pattern`` exactly and names a real date, else NULL."""
    return F.to_date(parse_timestamp(c, pattern, strip_text))


def split_type_spec(spec: str) -> tuple[str, str | None]:
    """Split ``'timestamp(dd/MM/yyyy HH:mm)'`` into ``('timestamp', 'dd/MM/yyyy HH:mm')``.

    The pattern runs to the last closing parenthesis, so patterns may hold
    parentheses themselves.
    """
    spec = spec.strip()
    open_at = spec.find("(")
    if open_at < 0 or not spec.endswith(")"):
        return spec.lower(), None
    name = spec[:open_at].strip().lower()
    if name not in ("date", "timestamp"):
        return spec.lower(), None
    return name, spec[open_at + 1 : spec.rindex(")")]


def parse_as(c: Column | str, spec: str, source_is_text: bool = True) -> Column:
    """Cast a column to the type named by ``spec``; NULL where the value does not convert.

    ``spec`` is a Spark type name such as ``int`` or ``double``, or
    ``date(PATTERN)`` / ``timestamp(PATTERN)``. Text is stripped first; integer
    types take only an optional sign and digits; floating-point types only plain
    decimal numbers; ``timestamp`` and ``date`` without a pattern use
    ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd``. Other types use ``try_cast``.
    """
    name, pattern = split_type_spec(spec)
    column = _col(c)
    if not source_is_text:
        if pattern is not None:
            column = column.cast("string")
        else:
            return column.try_cast(name)
    if name == "timestamp":
        return parse_timestamp(column, pattern or DEFAULT_TIMESTAMP_PATTERN)
    if name == "date":
        return parse_date(column, pattern or "yyyy-MM-dd")
    if name in _INTEGRAL_TYPES:
        return parse_integer(column, name)
    if name in _FRACTIONAL_TYPES:
        return parse_decimal(column, name)
    if name == "string":
        return column
    return strip(column).try_cast(name)
