"""Column expressions over beverage names.

A beverage name is meant to read ``<brew>_<flavor>``.  Delivered names are
never normalised, so these helpers take names exactly as given.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_part(name: Column | str, index: int, sep: str = SEPARATOR) -> Column:
    """Zero-based part of ``name`` split on the literal ``sep``.

    Part 0 is the text before the first separator (the whole name when
    there is none).  Part ``i > 0`` is the text between separators ``i``
    and ``i + 1``; it is NULL when the name has fewer parts, and an empty
    part stays an empty string.
    """
    name = _col(name)
    if index == 0:
        return F.substring_index(name, sep, 1)
    return F.get(F.split(name, _regex_literal(sep), -1), index)


def brew(name: Column | str) -> Column:
    """First part of a beverage name."""
    return name_part(name, 0)


def flavor(name: Column | str) -> Column:
    """Second part of a beverage name, NULL without a separator."""
    return name_part(name, 1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def has_outer_space(name: Column | str) -> Column:
    """True when the name starts or ends with white space."""
    return _col(name).rlike(r"(?U)^\s|\s$")


def is_regular_name(name: Column | str) -> Column:
    """True for names of exactly two non-empty parts without outer space."""
    name = _col(name)
    return name.rlike(r"^[^_]+_[^_]+$") & ~has_outer_space(name)


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), outer white space removed, lower case.

    Spark has no Unicode normalisation function, so this one small helper
    runs in Python on Arrow batches.  It is applied to distinct names only.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
