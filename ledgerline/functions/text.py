"""Text normalisation for finding names that differ only in spelling form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalisation; this is the only Python step.
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalise_text(c: str | Column) -> Column:
    """NFC form, full Unicode lower case, trimmed, inner white space runs made one space."""
    col = F.col(c) if isinstance(c, str) else c
    lowered = F.lower(_nfc(col))
    collapsed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", "")
