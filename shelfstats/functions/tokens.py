"""Splitting memo text into words.

A word is a maximal non-empty run of characters other than space
(U+0020), line feed and carriage return.  Tabs, no-break spaces and
punctuation belong to words; case and Unicode form are kept, so ``Café``,
``café`` and a decomposed ``café`` are three different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "[ \\n\\r]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for blank text."""
    return F.filter(F.split(text, SEPARATORS, -1), lambda w: w != F.lit(""))
