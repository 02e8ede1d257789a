"""Text keys for grouping hotels by place and the geocoder query text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Spark SQL has no Unicode normalization; this Arrow-batched helper only
    # runs on the short place-name columns of the hotel table.
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(text: Column | str) -> Column:
    """Unicode NFC form of the text, so composed and decomposed accents compare equal.

    Pure ASCII text is already in NFC; only other values are sent to Python.
    """
    col = _col(text)
    return F.when(col.rlike(r"[^\x00-\x7F]"), _nfc(col)).otherwise(col)


def collapse_space(text: Column | str) -> Column:
    """Trim white space at both ends and collapse inner runs of it to one space."""
    col = _col(text)
    return F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " ")


def place_key(text: Column | str) -> Column:
    """NFC, trimmed, inner white space collapsed and lower-cased; null stays null."""
    return F.lower(collapse_space(nfc(text)))


def country_key(country: Column | str) -> Column:
    """Country code trimmed and upper-cased; null stays null."""
    return F.upper(F.regexp_replace(_col(country), r"^\s+|\s+$", ""))


def address_query(address: Column | str, city: Column | str, country: Column | str) -> Column:
    """Geocoder query ``Address, City, Country`` exactly as stored; null when any part is null.

    ``concat`` (not ``concat_ws``) is used on purpose so that a null part is never skipped.
    """
    sep = F.lit(", ")
    return F.concat(_col(address), sep, _col(city), sep, _col(country))
