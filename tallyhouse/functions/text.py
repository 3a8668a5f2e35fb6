"""Text normalisation for matching names and phone numbers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _fold(names: pd.Series) -> pd.Series:
    def one(s):
        if s is None:
            return None
        folded = unicodedata.normalize("NFC", s).casefold()
        return " ".join(folded.split())

    return names.map(one)


def fold_name(col) -> Column:
    """NFC-normalised, case-folded name with white space trimmed and collapsed.

    Unicode normalisation and full case folding have no JVM built-in, so this
    is a vectorised (Arrow) Python helper; use it only on name columns.
    """
    return _fold(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))


def plain_text(col) -> Column:
    """NFC-normalised lower-case text with white space trimmed and collapsed; accents stay."""
    return _composed(F.col(col) if isinstance(col, str) else col)


def phone_digits(col) -> Column:
    """Digits of a phone number, dropping a leading 55 country code when the
    number would otherwise exceed 11 digits.  Empty results become null."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    trimmed = F.when(
        (F.length(digits) > 11) & digits.startswith("55"), F.substring(digits, 3, 1 << 20)
    ).otherwise(digits)
    return F.when(F.length(trimmed) > 0, trimmed)
