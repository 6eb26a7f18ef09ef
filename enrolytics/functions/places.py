"""One spelling for place names that were typed differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTER_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def _composed(text: Column) -> Column:
    """Letters and their accents joined into single characters (Unicode NFC),
    which Spark has no function for."""

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return compose(text)


def standard_places(rows: DataFrame) -> DataFrame:
    """``rows`` with its state, district and pincode in one spelling: upper case,
    composed accents, no white space at either end, no ``.0`` after a pincode;
    empty text is NULL. Columns that are missing stay so.

    Group by the names as typed first: places are few, rows are many.
    """
    def standard(name: str) -> Column:
        text = _composed(F.upper(F.regexp_replace(name, OUTER_BLANKS, "")))
        if name == "pincode":
            text = F.regexp_replace(text, r"\.0\z", "")
        return F.nullif(text, F.lit(""))

    return rows.withColumns({c: standard(c) for c in ("state", "district", "pincode")
                             if c in rows.columns})
