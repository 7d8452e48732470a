"""Unicode-aware trimming, masking and case conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII and Latin-1 whitespace control characters, plus every Unicode separator.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's built-in trim strips only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase an identifier for matching."""
    return F.lower(trimmed(text))


def code_form(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a currency code, for reporting."""
    return F.upper(trimmed(text))


def is_not_blank(text: Column | str) -> Column:
    """Check whether a string is non-empty after trimming. Returns null for null input."""
    return trimmed(text) != ""


def masked(text: Column | str) -> Column:
    """Mask a string, replacing uppercase letters with X, other letters and marks with x, and digits with n."""
    regex_masked = F.regexp_replace(text, r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]", "x")
    regex_masked = F.regexp_replace(
        F.regexp_replace(regex_masked, r"\p{Lu}", "X"), r"\p{Nd}", "n"
    )
    # The built-in mask is faster but leaves caseless scripts unmasked, so use it only for ASCII strings.
    return F.when(F.octet_length(text) == F.length(text), F.mask(text)).otherwise(
        regex_masked
    )


def pascal_case(name: Column | str) -> Column:
    """Convert a name to PascalCase, splitting words on underscores and whitespace."""
    words = F.regexp_replace(F.lower(name), f"[_{WHITESPACE}]+", " ")
    return F.replace(F.initcap(words), F.lit(" "))
