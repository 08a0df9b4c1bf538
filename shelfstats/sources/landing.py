"""Delivered delimited files: choosing deliveries and judging lines.

Delivered files arrive as rows of ``landing_lines``: file name, one-based
line number, raw line text and arrival time.  A file may be delivered twice
(same name and lines, later arrival); ingest loads each name once, from its
earliest delivery.  File names read ``<kind>_<source>_<yyyymmdd>_<n>.txt``
where kind ``menu`` holds ``product,branch`` lines and ``cons`` holds
``product,consumer`` lines.

Line rules (after dropping one leading byte-order mark and one trailing
carriage return, without trimming; quotes are ordinary characters):

* empty lines, and a first line equal to the kind's header, are skipped;
* a line is valid when it splits on ``,`` into exactly two fields, the first
  neither empty nor ``\\N``; for ``cons`` the second is ``\\N`` (no count)
  or a 32-bit integer, for ``menu`` it is ``Branch`` followed by digits;
* every other line goes to quarantine unchanged.

All of this is column expressions: nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.lines import (NULL_MARK, fields, file_kind, file_source,
                                        int32_or_null, is_int32_text, strip_line)

HEADERS = {"menu": "product,branch", "cons": "product,consumer"}


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery only.

    Only files that were delivered again are looked up, and these are few,
    so the text of all other lines stays where it was read.
    """
    again = (lines.groupBy(F.col("file").alias("again"))
             .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
             .where(F.col("last") > F.col("first")))
    return lines.join(again, (F.col("file") == F.col("again")) & (F.col("arrived_at") > F.col("first")),
                      "left_anti")


def judged_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``source``, ``status`` and the parsed fields to each line.

    ``status`` is ``valid``, ``invalid`` or ``skipped``.  Lines of files of
    any other kind are all ``invalid``.
    """
    kind = file_kind(F.col("file"))
    clean = strip_line(F.col("value"))
    parts = fields(F.col("_clean"))
    first = F.get(F.col("_parts"), 0)
    second = F.get(F.col("_parts"), 1)
    header = (F.when(F.col("kind") == "menu", F.lit(HEADERS["menu"]))
              .when(F.col("kind") == "cons", F.lit(HEADERS["cons"])))
    skipped = (F.col("_clean") == "") | ((F.col("line_no") == 1) & (F.col("_clean") == header))
    shape_ok = (F.size("_parts") == 2) & (first != "") & (first != NULL_MARK)
    cons_ok = shape_ok & ((second == NULL_MARK) | is_int32_text(second))
    menu_ok = shape_ok & second.rlike(r"^Branch[0-9]+\z")
    valid = (F.when(F.col("kind") == "cons", cons_ok)
             .when(F.col("kind") == "menu", menu_ok)
             .otherwise(F.lit(False)))
    status = (F.when(F.col("kind") == "other", F.lit("invalid"))
              .when(skipped, F.lit("skipped"))
              .when(valid, F.lit("valid"))
              .otherwise(F.lit("invalid")))
    return (lines
            .withColumn("kind", kind)
            .withColumn("source", file_source(F.col("file")))
            .withColumn("_clean", clean)
            .withColumn("_parts", parts)
            .withColumn("status", status)
            .withColumn("product", first)
            .withColumn("_second", second))


def sales_rows(judged: DataFrame) -> DataFrame:
    """``source, product, consumer, file, line_no`` of valid ``cons`` lines."""
    return (judged.where((F.col("kind") == "cons") & (F.col("status") == "valid"))
            .select("source", "product",
                    int32_or_null(F.col("_second")).alias("consumer"),
                    "file", "line_no"))


def listing_rows(judged: DataFrame) -> DataFrame:
    """``source, product, branch, file, line_no`` of valid ``menu`` lines."""
    return (judged.where((F.col("kind") == "menu") & (F.col("status") == "valid"))
            .select("source", "product", F.col("_second").alias("branch"), "file", "line_no"))


def quarantined(judged: DataFrame, kind: str | None = None) -> DataFrame:
    """``file, line_no, value`` of invalid lines, value unchanged."""
    bad = judged.where(F.col("status") == "invalid")
    if kind is not None:
        bad = bad.where(F.col("kind") == kind)
    return bad.select("file", "line_no", "value")


def ingest_sales_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales rows and quarantined lines of ``cons_`` files, each file once."""
    judged = judged_lines(earliest_deliveries(lines.where(F.col("file").startswith("cons_"))))
    return sales_rows(judged), quarantined(judged)


def ingest_listing_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed listing rows and quarantined lines of ``menu_`` files, each file once."""
    judged = judged_lines(earliest_deliveries(lines.where(F.col("file").startswith("menu_"))))
    return listing_rows(judged), quarantined(judged)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``kind, file, line_no, value``: invalid lines of the earliest delivery
    of every ``menu_`` and ``cons_`` file, as ingest quarantines them."""
    known = lines.where(F.col("file").startswith("menu_") | F.col("file").startswith("cons_"))
    judged = judged_lines(earliest_deliveries(known))
    return judged.where(F.col("status") == "invalid").select("kind", "file", "line_no", "value")


def rejection_reason(judged: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule an invalid line breaks.

    ``kind`` (a file that is neither ``menu_`` nor ``cons_``), ``fields``
    (not exactly two comma-separated fields), ``product`` (empty or ``\\N``
    product), ``count`` (a sales count that is not ``\\N`` or a 32-bit
    integer) or ``branch`` (a listing branch that is not ``Branch<digits>``).
    Valid and skipped lines get NULL.
    """
    first, second = F.col("product"), F.col("_second")
    reason = (F.when(F.col("status") != "invalid", F.lit(None))
              .when(F.col("kind") == "other", F.lit("kind"))
              .when(F.size("_parts") != 2, F.lit("fields"))
              .when((first == "") | (first == NULL_MARK), F.lit("product"))
              .when(F.col("kind") == "cons", F.lit("count"))
              .otherwise(F.lit("branch")))
    return judged.withColumn("reason", reason)


def rejections_by_reason(lines: DataFrame) -> DataFrame:
    """``kind, reason, n_lines, n_files``: rejected lines of each file's
    earliest delivery, grouped by the rule they break."""
    judged = rejection_reason(judged_lines(earliest_deliveries(lines)))
    return (judged.where(F.col("status") == "invalid")
            .groupBy("kind", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file").alias("n_files")))


def delimited_sales_rows(lines: DataFrame) -> DataFrame:
    """``product, consumer`` of every delivery of every ``cons_`` file.

    This is how a plain delimited-text table reads the files: no header
    handling and no rejection.  ``product`` is the text before the first
    comma (NULL if empty); ``consumer`` the second field as a 32-bit integer,
    NULL when missing, ``\\N`` or malformed; later fields are ignored.  Only
    empty lines are dropped.
    """
    return typed_sales_lines(lines.where(F.col("file").startswith("cons_")))


def typed_sales_lines(lines: DataFrame, null_mark: str = "") -> DataFrame:
    """``product, consumer`` of each line in ``value`` that is not empty.

    A product that is empty or ``null_mark`` is NULL.
    """
    product = F.get(F.col("_parts"), 0)
    return (lines.withColumn("_clean", strip_line(F.col("value")))
            .where(F.col("_clean") != "")
            .withColumn("_parts", fields(F.col("_clean")))
            .select(F.when(~product.isin("", null_mark), product).alias("product"),
                    int32_or_null(F.coalesce(F.get(F.col("_parts"), 1), F.lit(""))).alias("consumer")))


# Expected-result SQL (DuckDB) over a table named ``landing_lines``.  ``c`` holds
# each earliest delivery's lines with BOM and carriage return dropped.
_JUDGED = """
WITH e AS (SELECT file, MIN(arrived_at) AS arrived_at FROM landing_lines GROUP BY file),
     d AS (SELECT l.file, l.line_no, l.value,
                  regexp_replace(regexp_replace(l.value, '^\\x{FEFF}', ''), '\\r$', '') AS c
           FROM landing_lines l JOIN e ON l.file = e.file AND l.arrived_at = e.arrived_at),
     j AS (SELECT *, string_split(c, ',') AS p,
                  CASE WHEN starts_with(file, 'menu_') THEN 'menu'
                       WHEN starts_with(file, 'cons_') THEN 'cons' ELSE 'other' END AS kind,
                  split_part(file, '_', 2) AS source
           FROM d),
     s AS (SELECT *,
             CASE WHEN kind = 'other' THEN 'invalid'
                  WHEN c = '' OR (line_no = 1 AND c = CASE kind WHEN 'menu' THEN 'product,branch'
                                                             ELSE 'product,consumer' END) THEN 'skipped'
                  WHEN len(p) = 2 AND p[1] <> '' AND p[1] <> '\\N' AND (
                       (kind = 'cons' AND (p[2] = '\\N' OR (regexp_full_match(p[2], '-?[0-9]+')
                                                          AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL)))
                    OR (kind = 'menu' AND regexp_full_match(p[2], 'Branch[0-9]+'))) THEN 'valid'
                  ELSE 'invalid' END AS status
           FROM j)
"""

INGEST_CONSUMPTION_FILES_SQL = _JUDGED + """
SELECT source, p[1] AS product,
       CASE WHEN p[2] = '\\N' THEN NULL ELSE CAST(p[2] AS INTEGER) END AS consumer,
       file, line_no
FROM s WHERE kind = 'cons' AND status = 'valid'
"""

INGEST_LISTING_FILES_SQL = _JUDGED + """
SELECT source, p[1] AS product, p[2] AS branch, file, line_no
FROM s WHERE kind = 'menu' AND status = 'valid'
"""

QUARANTINED_LANDING_LINES_SQL = _JUDGED + """
SELECT kind, file, line_no, value FROM s WHERE kind IN ('menu', 'cons') AND status = 'invalid'
"""

REJECTIONS_BY_REASON_SQL = _JUDGED + """
SELECT kind,
       CASE WHEN kind = 'other' THEN 'kind'
            WHEN len(p) <> 2 THEN 'fields'
            WHEN p[1] = '' OR p[1] = '\\N' THEN 'product'
            WHEN kind = 'cons' THEN 'count' ELSE 'branch' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(COUNT(DISTINCT file) AS BIGINT) AS n_files
FROM s WHERE status = 'invalid' GROUP BY 1, 2
"""

LANDING_LINE_ERRORS_SQL = _JUDGED + """
SELECT file, kind, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(*) FILTER (WHERE status = 'valid') AS BIGINT) AS n_valid,
       CAST(COUNT(*) FILTER (WHERE status = 'invalid') AS BIGINT) AS n_invalid,
       CAST(COUNT(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS n_skipped
FROM s GROUP BY file, kind
"""

# Loading the same deliveries from text files: ``\\N`` is a missing product there.
LOAD_SALES_FOLDER_SQL = """
WITH l AS (SELECT unnest(string_split(value, chr(10))) AS value FROM landing_lines
           WHERE starts_with(file, 'cons_')),
     d AS (SELECT regexp_replace(regexp_replace(value, '^\\x{FEFF}', ''), '\\r$', '') AS c FROM l),
     p AS (SELECT string_split(c, ',') AS p FROM d WHERE c <> '')
SELECT CASE WHEN p[1] NOT IN ('', '\\N') THEN p[1] END AS product,
       CASE WHEN regexp_full_match(COALESCE(p[2], ''), '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END
         AS consumer
FROM p
"""

LOAD_DELIMITED_TABLE_SQL = """
WITH d AS (SELECT regexp_replace(regexp_replace(value, '^\\x{FEFF}', ''), '\\r$', '') AS c
           FROM landing_lines WHERE starts_with(file, 'cons_')),
     p AS (SELECT string_split(c, ',') AS p FROM d WHERE c <> '')
SELECT CASE WHEN p[1] = '' THEN NULL ELSE p[1] END AS product,
       CASE WHEN regexp_full_match(COALESCE(p[2], ''), '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END
         AS consumer
FROM p
"""
