"""Parsing of values delivered as text: numbers, missing markers and yes/no labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Label spellings accepted as yes and as no, compared after trimming, case ignored.
POSITIVE_LABELS = ("true", "1")
NEGATIVE_LABELS = ("false", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, carriage returns)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text parsed as a double; null for ``?``, empty or unparsable text."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def encode_label(c: Column | str) -> Column:
    """Yes/no text to 1/0 after trimming, case ignored; null for anything else."""
    t = F.lower(strip_ws(c))
    return (F.when(t.isin(*POSITIVE_LABELS), F.lit(1))
            .when(t.isin(*NEGATIVE_LABELS), F.lit(0))
            .cast("int"))
