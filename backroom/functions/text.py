"""Column expressions for text cleanup, labels and file names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback labels the account pages show when a value cannot be read:
# "failed to read name" and "failed to read position".
NAME_FALLBACK = "姓名讀取失敗"
ROLE_FALLBACK = "職位讀取失敗"

# Shape of an email address the sign-up form accepts; a dotless domain passes.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def norm(c: Column | str) -> Column:
    """Trimmed and lower-cased text, the form statuses and keys are compared in."""
    return F.lower(strip_ws(c))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or ""."""
    return F.nullif(_c(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or "" (white space alone is not blank)."""
    c = _c(c)
    return c.isNull() | (c == F.lit(""))


def display_name(c: Column | str, fallback: str = NAME_FALLBACK) -> Column:
    """The value, or the fallback label when it is NULL or ""."""
    return F.coalesce(blank_to_null(c), F.lit(fallback))


def price_label(price: Column | str) -> Column:
    """"$" followed by the whole price, e.g. "$250" or "$-5"."""
    return F.concat(F.lit("$"), _c(price).cast("string"))


def recommended_mark(recommended: Column | str) -> Column:
    """"★" for a recommended product, "-" otherwise."""
    return F.when(_c(recommended), F.lit("★")).otherwise(F.lit("-"))


def email_shape_ok(c: Column | str) -> Column:
    return _c(c).rlike(EMAIL_SHAPE)


def stored_file_name(product_id: Column | str, file_name: Column | str) -> Column:
    """Sanitized stored name `<id>_<file name>` of an uploaded image.

    Runs of slashes and white space become one "_", characters outside
    A-Z a-z 0-9 _ . - are dropped (accented and non-Latin letters included), and
    leading and trailing "." and "_" are removed.
    """
    raw = F.concat(_c(product_id).cast("string"), F.lit("_"), _c(file_name))
    joined = F.regexp_replace(raw, r"[/\s]+", "_")
    kept = F.regexp_replace(joined, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(kept, r"^[._]+|[._]+$", "")


def phone_key(c: Column | str, min_digits: int = 8) -> Column:
    """Digits of a phone number with a leading country code 886 read as 0.

    NULL when fewer than `min_digits` digits remain, so short fragments never
    link accounts.
    """
    digits = F.regexp_replace(_c(c), r"[^0-9]", "")
    local = F.regexp_replace(digits, r"^886", "0")
    return F.when(F.length(local) >= min_digits, local)
