"""Strict validation and parsing of numeric and date strings.

Casts are too lenient for validation: they accept '1d' as a number and '2020' as a date. These expressions match the
entire string against a pattern first and never raise, regardless of the ANSI and time parser settings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import WHITESPACE, trimmed

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_DIGITS = r"\p{Nd}++(?:_\p{Nd}++)*+"
_INTEGER = rf"\A[+-]?{_DIGITS}\z"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_NUMBER = rf"(?i)\A[+-]?(?:{_DECIMAL}|nan|inf|infinity)\z"

_YEAR = "(?!0000)[0-9]{4}"
_ISO_CALENDAR_DATE = rf"\A({_YEAR})(-?)([0-9]{{2}})\2([0-9]{{2}})\z"
_ISO_WEEK_DATE = rf"\A{_YEAR}(-?)W[0-9]{{2}}(?:\1[1-7])?\z"
# 9999-12-31 as year, week and weekday.
_MAX_ISO_WEEK_DATE = "9999525"

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# Regex for each supported date format directive.
_DIRECTIVES = {
    "%Y": _YEAR,
    "%y": "[0-9]{2}",
    "%m": "1[0-2]|0?[1-9]",
    "%b": f"(?i:{'|'.join(_SHORT_MONTHS)})",
    "%B": f"(?i:{'|'.join(_MONTHS)})",
    "%d": "3[01]|[12][0-9]|[0 ]?[1-9]",
    "%j": "36[0-6]|3[0-5][0-9]|[12][0-9]{2}|0?[1-9][0-9]|0{0,2}[1-9]",
    "%a": f"(?i:{'|'.join(weekday[:3] for weekday in _WEEKDAYS)})",
    "%A": f"(?i:{'|'.join(_WEEKDAYS)})",
    "%H": "2[0-3]|[01]?[0-9]",
    "%I": "1[0-2]|0?[1-9]",
    "%p": "(?i:am|pm)",
    "%M": "[0-5]?[0-9]",
    "%S": "[0-5]?[0-9]",
    "%f": "[0-9]{1,6}",
    "%z": "Z|[+-](?:2[0-3]|[01][0-9])(?:(?::[0-5][0-9]){1,2}|(?:[0-5][0-9]){1,2})",
}

# Two-digit years at or above the pivot map to the 1900s; lower ones map to the 2000s.
_CENTURY_PIVOT = 69


def is_integer(text: Column) -> Column:
    """Check for an optionally signed integer of any length or script, allowing single underscores between digits."""
    return trimmed(text).rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Check for an integer, a decimal with an optional exponent, nan, inf or infinity."""
    return trimmed(text).rlike(_NUMBER)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless it passes `is_number` and its digits are ASCII."""
    return F.when(
        is_number(text), F.replace(trimmed(text), F.lit("_")).try_cast("double")
    )


def iso_date(text: Column) -> Column:
    """Parse an ISO 8601 calendar or week date, returning null unless the entire string is a valid date."""
    calendar_date = F.regexp_replace(text, _ISO_CALENDAR_DATE, "$1-$3-$4").try_cast(
        "date"
    )
    return F.when(text.rlike(_ISO_CALENDAR_DATE), calendar_date).when(
        text.rlike(_ISO_WEEK_DATE), _parse_week_date(text)
    )


def _parse_week_date(text: Column) -> Column:
    digits = F.rpad(F.translate(text, "-W", ""), 7, "1")
    year, week, weekday = (
        F.substring(digits, *span).try_cast("int") for span in ((1, 4), (5, 2), (7, 1))
    )
    # An ISO week belongs to the year of its Thursday, and 4 January is always in week 1.
    january_4 = F.concat(F.substring(digits, 1, 4), F.lit("-01-04")).try_cast("date")
    thursday = F.date_add(F.trunc(january_4, "week"), week * 7 - 4)
    in_range = (F.year(thursday) == year) & (digits <= _MAX_ISO_WEEK_DATE)
    return F.when(in_range, F.date_add(thursday, weekday - 4))


def get_format_error(date_format: str) -> str | None:
    """Return an error message if the format has an unsupported directive, otherwise None."""
    unknown = [
        token
        for token in _tokenize_format(date_format)
        if token[0] == "%" and token not in (*_DIRECTIVES, "%%")
    ]
    return f"unknown directive {unknown[0]!r} in the format" if unknown else None


def formatted_date(text: Column, date_format: str) -> Column:
    """Parse a date with a strftime-style format, returning null unless the entire string matches and is a valid date.

    Supports %Y %y %m %b %B %d %j %a %A %H %I %p %M %S %f %z and %%; any other directive raises ValueError. Whitespace
    matches any run of whitespace, and all other characters match literally. Weekdays are not validated against the
    date. Components missing from the format default to those of 1900-01-01 00:00 UTC.
    """
    pattern, groups = _compile_format(date_format)
    if groups.keys() >= {"%Y", "%m", "%d"}:
        reordered = F.regexp_replace(
            text, pattern, f"${groups['%Y']}-${groups['%m']}-${groups['%d']}"
        )
        date = F.replace(reordered, F.lit(" ")).try_cast("date")
    else:
        date = _date_from_parts(
            {
                token: F.regexp_extract(text, pattern, index)
                for token, index in groups.items()
            }
        )
    return F.when(text.rlike(pattern), date)


def parse_epoch_seconds(text: Column, date_format: str) -> Column:
    """Parse a timestamp to whole seconds since the Unix epoch, returning null whenever `formatted_date` does."""
    pattern, groups = _compile_format(date_format)

    def extract(directive: str) -> Column:
        return (
            F.regexp_extract(text, pattern, groups[directive])
            if directive in groups
            else F.lit("0")
        )

    def to_seconds(*time_parts: Column) -> Column:
        return sum(
            part.try_cast("bigint") * unit
            for part, unit in zip(time_parts, (3600, 60, 1), strict=True)
        )

    hour = extract("%H")
    if "%I" in groups:
        hour = extract("%I").try_cast("int") % 12 + F.when(
            F.upper(extract("%p")) == "PM", 12
        ).otherwise(0)
    offset_digits = F.rpad(F.translate(extract("%z"), "+-:Z", ""), 6, "0")
    abs_offset = to_seconds(
        *[F.substring(offset_digits, start, 2) for start in (1, 3, 5)]
    )
    utc_offset = F.when(extract("%z").startswith("-"), -1).otherwise(1) * abs_offset
    epoch_days = F.unix_date(formatted_date(text, date_format)).cast("bigint")
    return (
        epoch_days * 86_400
        + to_seconds(hour, extract("%M"), extract("%S"))
        - utc_offset
    )


def _tokenize_format(date_format: str) -> list[str]:
    return re.findall(r"%.|\s+|.", date_format, re.DOTALL)


def _compile_format(date_format: str) -> tuple[str, dict[str, int]]:
    """Return the regex for a date format and the capture group index of each directive."""
    if error := get_format_error(date_format):
        raise ValueError(error)

    def to_regex(token: str) -> str:
        if token in _DIRECTIVES:
            return f"({_DIRECTIVES[token]})"
        return (
            f"[{WHITESPACE}]++"
            if token.isspace()
            else re.escape(token.replace("%%", "%"))
        )

    tokens = _tokenize_format(date_format)
    groups = {
        token: index
        for index, token in enumerate((t for t in tokens if t in _DIRECTIVES), start=1)
    }
    return rf"\A{''.join(map(to_regex, tokens))}\z", groups


def _date_from_parts(parts: dict[str, Column]) -> Column:
    year = parts.get("%Y", F.lit("1900"))
    if "%y" in parts:
        year = F.concat(
            F.when(parts["%y"] >= str(_CENTURY_PIVOT), "19").otherwise("20"),
            parts["%y"],
        )
    if "%j" in parts:
        date = F.date_add(year.try_cast("date"), parts["%j"].try_cast("int") - 1)
        return F.when(F.year(date) == year.try_cast("int"), date)
    month = parts.get("%m", F.lit("1"))
    for directive, month_names in (("%b", _SHORT_MONTHS), ("%B", _MONTHS)):
        if directive in parts:
            month = F.array_position(F.lit(month_names), F.lower(parts[directive]))
    return F.concat_ws("-", year, month, F.ltrim(parts.get("%d", F.lit("1")))).try_cast(
        "date"
    )
