"""Word counts over memo text.

Tokens come from :func:`shelfstats.functions.tokens.words`.  Counting is a
``groupBy`` with partial aggregation, so the most frequent words (the
distribution is steep) are pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.tokens import words


def tokenize_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """``file, line_no, position, word``: one row per word occurrence.

    ``position`` is the one-based order of the word within its line.
    """
    return lines.select("file", "line_no",
                        F.posexplode(words(F.col(text))).alias("pos", "word")) \
        .select("file", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, n``: occurrences of every word over all lines."""
    return (lines.select(F.explode(words(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def top_words(lines: DataFrame, k: int = 10, text: str = "value") -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words, ties by word."""
    top = word_count(lines, text).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def approx_top_words(lines: DataFrame, k: int = 10, max_items: int = 16384,
                     text: str = "value") -> DataFrame:
    """``rank, word, n``: approximate heavy hitters in bounded memory.

    Uses Spark's ``approx_top_k`` frequent-items sketch: each task keeps at
    most ``max_items`` counters and sketches merge across tasks, so memory
    does not grow with the vocabulary.  Count error is about
    ``3.5 * T / max_items`` for ``T`` tokens.
    """
    tokens = lines.select(F.explode(words(F.col(text))).alias("word"))
    sketch = tokens.agg(F.call_function("approx_top_k", F.col("word"), F.lit(k),
                                        F.lit(max_items)).alias("top"))
    items = sketch.select(F.posexplode("top").alias("pos", "item"))
    return items.select((F.col("pos") + 1).cast("int").alias("rank"),
                        F.col("item.item").alias("word"),
                        F.col("item.count").cast("bigint").alias("n"))


# Expected-result SQL (DuckDB) over a table named ``text_lines``.  Words are the
# non-empty pieces of the text split on space, line feed and carriage return.
_TOKENS = """
WITH t AS (SELECT file, line_no,
                  list_filter(regexp_split_to_array(value, '[ \\n\\r]+'), lambda x: x <> '') AS w
           FROM text_lines)
"""

WORD_COUNT_SQL = _TOKENS + """
SELECT word, CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT unnest(w) AS word FROM t) GROUP BY word
"""

TOP_WORDS_SQL = _TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM (SELECT word, CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT unnest(w) AS word FROM t) GROUP BY word)
ORDER BY n DESC, word ASC LIMIT 10
"""

TOKENIZE_LINES_SQL = _TOKENS + """
SELECT file, line_no, CAST(i AS INTEGER) AS position, w[i] AS word
FROM (SELECT file, line_no, w, unnest(range(1, len(w) + 1)) AS i FROM t)
"""
