"""Token keys for entity resolution.

Spark has no Unicode normalisation function, so accent folding runs in a small
Arrow-batched pandas UDF.  It is applied to distinct spellings only, never to
fact rows.  The helper is built inside :func:`token_key_column` so it is
shipped to executors by value and needs no installed package there.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def make_token_key(stopwords: Iterable[str]):
    """A function text -> sorted distinct tokens: upper-case, canonical
    decomposition with combining marks dropped, every character that is not a
    letter or digit a separator, stop words removed."""
    stop = frozenset(stopwords)

    def token_key(text: str) -> list[str]:
        import unicodedata
        decomposed = unicodedata.normalize("NFD", text.upper())
        chars = []
        for ch in decomposed:
            cat = unicodedata.category(ch)
            if cat.startswith("M"):
                continue
            chars.append(ch if (cat.startswith("L") or cat == "Nd") else " ")
        return sorted({t for t in "".join(chars).split(" ") if t and t not in stop})

    return token_key


def token_key_column(c: Column, stopwords: Iterable[str]) -> Column:
    token_key = make_token_key(stopwords)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _keys(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else token_key(v))

    return _keys(c)
