"""Spellings of account handles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def plain_common_form(handle: str) -> str:
    """The handle without outer white space, in lower case, with its accents composed."""
    return unicodedata.normalize("NFC", handle.strip(WHITE_SPACE).lower())


@F.pandas_udf(StringType())
def common_form(handles: pd.Series) -> pd.Series:
    """``plain_common_form`` of a column; null stays null.  Spark has no function that composes accents."""
    forms = {h: plain_common_form(h) for h in handles.dropna().unique()}
    return handles.map(forms, na_action="ignore")
