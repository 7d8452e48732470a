"""Tests comparing column expressions with the Python standard library on hand-picked and random strings."""

import random
import sys
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.support import by_hand
from tests.support.compare import assert_rows, table
from waybill.functions import text, validity
from waybill.functions.columns import is_unset, labels_where, named, format_as_string
from waybill.operators.rules import Rule


def random_texts(tokens, count, max_tokens):
    rng = random.Random(11)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def with_typos(values, alphabet):
    """Yield each string unchanged, then with one character deleted, replaced or inserted."""
    rng = random.Random(5)
    for original in values:
        index = rng.randrange(len(original) + 1)
        char = rng.choice(alphabet)
        head, tail = original[:index], original[index:]
        yield from (
            original,
            head + tail[1:],
            head + char + tail[1:],
            head + char + tail,
        )


def assert_computes(spark, column_fn, reference_fn, values):
    values = list(values)
    actual_df = table(spark, "text string", None, *values).select(
        "text", column_fn(F.col("text"))
    )
    assert_rows(
        actual_df, [(None, None), *((value, reference_fn(value)) for value in values)]
    )


def random_timestamps(first_year, last_year):
    rng = random.Random(2)
    start = datetime(first_year, 1, 1)
    span_seconds = int((datetime(last_year, 12, 31) - start).total_seconds())
    return [start + timedelta(seconds=rng.randrange(span_seconds)) for _ in range(500)]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_trimming_and_case_conversion(spark):
    values = random_texts([*text.WHITESPACE, *"aßİΣ😀\u200b\ufeff" * 4], 1000, 6)
    assert_computes(spark, text.normalized, lambda value: value.strip().lower(), values)
    assert_computes(spark, text.code_form, lambda value: value.strip().upper(), values)


def test_masking_handles_unicode_scripts(spark):
    def mask_char(char):
        category = unicodedata.category(char)
        return {"Lu": "X", "Nd": "n"}.get(category) or (
            "x" if category[0] in "LM" else char
        )

    values = random_texts("AnXx7 -@Éǅ織٤²😀𝐀𝟗\u0301", 1000, 5)
    assert_computes(
        spark, text.masked, lambda value: "".join(map(mask_char, value)), values
    )


def test_pascal_case(spark):
    expected = {
        "VENDOR_ID": "VendorId",
        "OLD__CODE_": "OldCode",
        "REF#NO": "Ref#no",
        "LINE_3RD": "Line3rd",
        "_\u3000": "",
        "post\xa0code": "PostCode",
        "ßx_ǆa": "Ssxǅa",
    }
    assert_computes(spark, text.pascal_case, expected.get, expected)


@pytest.mark.parametrize(
    ("check", "parse"), [(validity.is_integer, int), (validity.is_number, float)]
)
def test_numeric_validation_matches_python_parsing(spark, check, parse):
    values = random_texts(
        [*"00112٤𝟗+-._eE \n\u3000d,", "nan", "INF", "inity", "0x"], 20_000, 6
    )
    assert_computes(
        spark,
        check,
        lambda value: by_hand.try_parse(parse, value.strip()) is not None,
        values,
    )


def test_is_number_handles_very_long_strings(spark):
    digits = "1_" * 50_000
    assert_computes(
        spark,
        validity.is_number,
        lambda value: value.endswith("1"),
        [digits + "1", digits, digits + "1x"],
    )


def test_iso_date_parsing(spark):
    days = [timestamp.date() for timestamp in random_timestamps(1, 9999)] + [
        date.min,
        date.max,
        date(1582, 10, 10),
    ]
    weeks = ["{:04d}-W{:02d}-{}".format(*day.isocalendar()) for day in days]
    weeks += ["9999-W52-6", "0000-W01-1", "2021-W00-1"]
    iso_dates = [
        *map(str, days),
        *weeks,
        *(f"{year}-W53" for year in range(2014, 2030)),
        "0000-01-01",
        "2023-02-29",
    ]
    values = with_typos(
        [*iso_dates, *(value.replace("-", "") for value in iso_dates)], "0159-Ww \n٤"
    )
    assert_computes(spark, validity.iso_date, by_hand.iso_day, values)


@pytest.mark.parametrize(
    "date_format",
    [
        "%d/%m/%Y",
        "%Y-%m-%d",
        "%Y%m%d",
        "%d-%b-%y",
        "%B.%d.%Y",
        "%Y-%m-%d_%H:%M:%S",
        "(%m$%Y%%)",
    ],
)
def test_formatted_date_parsing(spark, date_format):
    values = with_typos(
        [
            timestamp.strftime(date_format)
            for timestamp in random_timestamps(1000, 2100)
        ],
        "0139/-. ٤",
    )
    assert_computes(
        spark,
        lambda column: validity.formatted_date(column, date_format),
        lambda value: by_hand.parse_date(value, date_format),
        values,
    )


@pytest.mark.parametrize(
    "stamp_format",
    ["%a %d/%m/%Y %I:%M %p %z", "%A, %d %B %Y %H:%M:%S%z", "%Y-%m-%d %I:%M %p"],
)
def test_parse_epoch_seconds_matches_strptime(spark, stamp_format):
    def to_epoch_seconds(value):
        parsed = by_hand.try_parse(
            lambda raw: datetime.strptime(raw, stamp_format), value
        )
        return parsed and int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())

    timezones = cycle(["Z", "+0000", "+05:30", "-0800", "+23:59:30", "+2400", "CET"])
    timestamps = [
        ts.strftime(stamp_format.replace("%z", next(timezones)))
        for ts in random_timestamps(1000, 9000)
    ]
    values = with_typos(timestamps, "0139: \u3000aP")
    assert_computes(
        spark,
        lambda column: validity.parse_epoch_seconds(column, stamp_format),
        to_epoch_seconds,
        values,
    )


@pytest.mark.parametrize("date_format", ["%Y %Q", "%d%"])
def test_rejects_unknown_format_directive(spark, date_format):
    assert (
        "unknown directive"
        in Rule(1, "date", {"column": "day", "format": date_format}).problem
    )
    with pytest.raises(ValueError, match="unknown directive"):
        validity.formatted_date(F.lit("2024"), date_format)


def test_day_of_year_does_not_roll_over(spark):
    expected = {
        "2024.366": date(2024, 12, 31),
        "2023.366": None,
        "2023.1": date(2023, 1, 1),
        "2023.0": None,
    }
    assert_computes(
        spark,
        lambda column: validity.formatted_date(column, "%Y.%j"),
        expected.get,
        expected,
    )


def test_format_as_string(spark):
    schema = "`a.b` bigint, amount decimal(18,2), day date, at timestamp_ntz"
    df = table(
        spark,
        schema,
        (-7, Decimal("5"), date(33, 1, 2), datetime(2024, 3, 31, 2, 30, 0, 999_999)),
    )
    formatted_df = df.select(
        *[format_as_string(named(field.name), field.dataType) for field in df.schema]
    )
    assert_rows(formatted_df, [("-7", "5.00", "0033-01-02", "2024-03-31 02:30:00")])


def test_unset_values_by_type(spark):
    schema = "text string, number double, flag boolean, items array<int>, raw binary"
    df = table(
        spark,
        schema,
        ("", -0.0, False, [], b""),
        (" ", float("nan"), True, [0], b"\0"),
        (None,) * 5,
    )
    unset_columns = labels_where(
        (field.name, is_unset(F.col(field.name), field.dataType)) for field in df.schema
    )
    assert_rows(df.select(unset_columns), [(df.columns,), ([],), (df.columns,)])
