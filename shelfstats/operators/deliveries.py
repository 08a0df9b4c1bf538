"""Audits of delivered files: line outcomes, repeated and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.lines import file_date
from shelfstats.sources.landing import (INGEST_CONSUMPTION_FILES_SQL, earliest_deliveries,
                                        ingest_sales_files, judged_lines)


def landing_line_errors(lines: DataFrame) -> DataFrame:
    """Per file: kind and how many lines of its earliest delivery load,
    are rejected or are skipped."""
    judged = judged_lines(earliest_deliveries(lines))
    s = F.col("status")
    return judged.groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(s == "valid").alias("n_valid"),
        F.count_if(s == "invalid").alias("n_invalid"),
        F.count_if(s == "skipped").alias("n_skipped"),
    )


def duplicate_file_deliveries(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, with first and last arrival and
    whether every delivery holds exactly the lines of the first.

    A delivery is one ``(file, arrived_at)`` and holds each line number at
    most once.  All deliveries of a file are identical exactly when every
    line number of the file appears in every delivery and always with the
    same text, so content is compared without joining deliveries: per
    ``(file, line_no)`` the number of deliveries holding it and whether its
    smallest and largest text are equal, then per file.
    """
    per_file = (lines.groupBy("file")
                .agg(F.count_distinct("arrived_at").alias("n_deliveries"),
                     F.min("arrived_at").alias("first_arrival"),
                     F.max("arrived_at").alias("last_arrival"))
                .where(F.col("n_deliveries") >= 2))
    per_line = (lines.join(per_file.select("file"), "file", "left_semi")
                .groupBy("file", "line_no")
                .agg(F.count(F.lit(1)).alias("n"),
                     (F.min("value") == F.max("value")).alias("same")))
    verdict = (per_line.join(per_file.select("file", "n_deliveries"), "file")
               .groupBy("file")
               .agg(F.bool_and((F.col("n") == F.col("n_deliveries")) & F.col("same"))
                    .alias("same_content")))
    return (per_file.join(verdict, "file")
            .select("file", "n_deliveries", "first_arrival", "last_arrival", "same_content"))


def late_file_arrivals(lines: DataFrame) -> DataFrame:
    """Files that arrived after files of the same kind and source with a
    later date in their name; ``n_overtaken`` counts those files.

    Counting is done without pairing files with each other.  For a file
    ``f`` and each later date ``d`` of its kind and source whose first file
    arrived before ``f``, a query row is placed among the files of date
    ``d`` ordered by arrival; a running count gives how many of them
    arrived strictly before ``f``.  Query rows are bounded by files times
    distinct dates and in practice are only the dates that really overtake
    ``f``; each window partition is one (kind, source, date).
    """
    parts = F.split(F.col("file"), "_", -1)
    files = (lines.groupBy("file").agg(F.min("arrived_at").alias("arrival"))
             .withColumn("_p", parts)
             .where(F.size("_p") >= 3)
             .select("file", "arrival",
                     F.get("_p", 0).alias("kind"), F.get("_p", 1).alias("source"),
                     file_date(F.col("file")).alias("file_date"))
             .where(F.col("file_date").isNotNull()))
    dates = (files.groupBy("kind", "source", F.col("file_date").alias("d"))
             .agg(F.min("arrival").alias("first_arrival")))
    queries = (files.join(dates, ["kind", "source"])
               .where((F.col("d") > F.col("file_date")) & (F.col("first_arrival") < F.col("arrival")))
               .select("kind", "source", "d", F.col("arrival").alias("t"), "file",
                       F.lit(1).alias("is_query")))
    points = files.select("kind", "source", F.col("file_date").alias("d"),
                          F.col("arrival").alias("t"), F.lit(None).cast("string").alias("file"),
                          F.lit(0).alias("is_query"))
    order = (Window.partitionBy("kind", "source", "d")
             .orderBy(F.col("t").asc(), F.col("is_query").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (queries.unionByName(points)
               .withColumn("before", F.sum(1 - F.col("is_query")).over(order))
               .where(F.col("is_query") == 1)
               .groupBy("file").agg(F.sum("before").alias("n_overtaken"))
               .where(F.col("n_overtaken") > 0))
    return (files.join(counted, "file")
            .select("file", "kind", "source", "file_date", "arrival",
                    F.col("n_overtaken").cast("bigint").alias("n_overtaken")))


def daily_consumers(lines: DataFrame) -> DataFrame:
    """``source, day, n_files, n_rows, consumers, consumers_7d`` from the valid
    lines of sales files, by the date in the file's name.

    Every calendar day from a source's first to its last has a row, so days
    without deliveries show as zeros.  Lines are summed per file before days
    are formed; the seven-day window then sees one row per day.
    """
    rows, _ = ingest_sales_files(lines)
    files = rows.groupBy("source", "file").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.sum("consumer").alias("consumers"))
    days = (files.withColumn("day", file_date(F.col("file"))).where(F.col("day").isNotNull())
            .groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows"),
                 F.sum("consumers").alias("consumers")))
    calendar = (days.groupBy("source").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
                .select("source", F.explode("days").alias("day")))
    week = Window.partitionBy("source").orderBy("day").rowsBetween(-6, Window.currentRow)
    return (calendar.join(days, ["source", "day"], "left").fillna(0)
            .withColumn("consumers_7d", F.sum("consumers").over(week)))


def daily_consumers_revisions(lines: DataFrame) -> DataFrame:
    """``source, day, known_on, revision, consumers, change``: each day's figure as files for it arrived.

    ``known_on`` is the UTC date of a file's earliest delivery; later ones
    bring nothing new.  ``consumers`` is the day's sum over all files that had
    arrived by the end of that date, ``change`` what that date added.  The
    running sum sees one row per source, day and date of arrival.
    """
    rows, _ = ingest_sales_files(lines)
    files = rows.groupBy("source", "file").agg(F.sum("consumer").alias("consumers"))
    arrivals = lines.groupBy("file").agg(F.min("arrived_at").alias("arrival"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival") / 86400).cast("int"))
    news = (files.withColumn("day", file_date(F.col("file"))).where(F.col("day").isNotNull())
            .join(arrivals, "file").groupBy("source", "day", utc_day.alias("known_on"))
            .agg(F.coalesce(F.sum("consumers"), F.lit(0)).alias("change")))
    so_far = Window.partitionBy("source", "day").orderBy("known_on")
    return news.select("source", "day", "known_on", F.row_number().over(so_far).alias("revision"),
                       F.sum("change").over(so_far).alias("consumers"), "change")


# Expected-result SQL (DuckDB) over a table named ``landing_lines``.
DAILY_CONSUMERS_SQL = """
WITH r AS (SELECT source, file, consumer,
                  CASE WHEN regexp_full_match(split_part(file, '_', 3), '[0-9]{8}')
                       THEN CAST(try_strptime(split_part(file, '_', 3), '%Y%m%d') AS DATE) END AS day
           FROM (""" + INGEST_CONSUMPTION_FILES_SQL + """)),
     d AS (SELECT source, day, COUNT(DISTINCT file) AS n_files, COUNT(*) AS n_rows,
                  COALESCE(SUM(consumer), 0) AS consumers
           FROM r WHERE day IS NOT NULL GROUP BY source, day),
     c AS (SELECT source, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
           FROM d GROUP BY source)
SELECT c.source, c.day, COALESCE(n_files, 0) AS n_files, COALESCE(n_rows, 0) AS n_rows,
       CAST(COALESCE(consumers, 0) AS BIGINT) AS consumers,
       CAST((SELECT COALESCE(SUM(w.consumers), 0) FROM d w WHERE w.source = c.source
             AND w.day BETWEEN c.day - 6 AND c.day) AS BIGINT) AS consumers_7d
FROM c LEFT JOIN d ON c.source = d.source AND c.day = d.day
"""

DAILY_CONSUMERS_REVISIONS_SQL = """
WITH r AS (SELECT source, file, consumer,
                  CASE WHEN regexp_full_match(split_part(file, '_', 3), '[0-9]{8}')
                       THEN CAST(try_strptime(split_part(file, '_', 3), '%Y%m%d') AS DATE) END AS day
           FROM (""" + INGEST_CONSUMPTION_FILES_SQL + """)),
     a AS (SELECT file, CAST(MIN(arrived_at) AS DATE) AS known_on FROM landing_lines GROUP BY file),
     k AS (SELECT r.*, known_on FROM r JOIN a ON r.file = a.file WHERE day IS NOT NULL),
     f AS (SELECT d.source, d.day, d.known_on,
                  (SELECT COALESCE(SUM(consumer), 0) FROM k
                   WHERE k.source = d.source AND k.day = d.day AND k.known_on <= d.known_on) AS consumers
           FROM (SELECT DISTINCT source, day, known_on FROM k) d)
SELECT source, day, known_on, CAST(ROW_NUMBER() OVER w AS INTEGER) AS revision,
       CAST(consumers AS BIGINT) AS consumers,
       CAST(consumers - COALESCE(LAG(consumers) OVER w, 0) AS BIGINT) AS change
FROM f WINDOW w AS (PARTITION BY source, day ORDER BY known_on)
"""

DUPLICATE_FILE_DELIVERIES_SQL = """
WITH d AS (SELECT file, arrived_at FROM landing_lines GROUP BY file, arrived_at),
     f AS (SELECT file, COUNT(*) AS n_deliveries, MIN(arrived_at) AS first_arrival,
                  MAX(arrived_at) AS last_arrival FROM d GROUP BY file HAVING COUNT(*) >= 2),
     fl AS (SELECT l.file, l.line_no, l.value FROM landing_lines l JOIN f
            ON l.file = f.file AND l.arrived_at = f.first_arrival),
     diff AS (SELECT d.file, d.arrived_at FROM d JOIN f ON d.file = f.file
              WHERE d.arrived_at <> f.first_arrival AND (
                EXISTS (SELECT line_no, value FROM landing_lines x
                        WHERE x.file = d.file AND x.arrived_at = d.arrived_at
                        EXCEPT SELECT line_no, value FROM fl WHERE fl.file = d.file)
                OR EXISTS (SELECT line_no, value FROM fl WHERE fl.file = d.file
                        EXCEPT SELECT line_no, value FROM landing_lines x
                        WHERE x.file = d.file AND x.arrived_at = d.arrived_at)))
SELECT file, CAST(n_deliveries AS BIGINT) AS n_deliveries,
       CAST(first_arrival AS TIMESTAMP) AS first_arrival, CAST(last_arrival AS TIMESTAMP) AS last_arrival,
       NOT EXISTS (SELECT 1 FROM diff WHERE diff.file = f.file) AS same_content
FROM f
"""

LATE_FILE_ARRIVALS_SQL = """
WITH f AS (SELECT file, MIN(arrived_at) AS arrival,
                  split_part(file, '_', 1) AS kind, split_part(file, '_', 2) AS source,
                  CAST(try_strptime(split_part(file, '_', 3), '%Y%m%d') AS DATE) AS file_date
           FROM landing_lines
           WHERE len(string_split(file, '_')) >= 3
             AND regexp_full_match(split_part(file, '_', 3), '[0-9]{8}')
           GROUP BY file)
SELECT a.file, a.kind, a.source, a.file_date, CAST(a.arrival AS TIMESTAMP) AS arrival,
       CAST(COUNT(*) AS BIGINT) AS n_overtaken
FROM f a JOIN f b ON a.kind = b.kind AND a.source = b.source
 AND b.file_date > a.file_date AND b.arrival < a.arrival
WHERE a.file_date IS NOT NULL
GROUP BY a.file, a.kind, a.source, a.file_date, a.arrival
"""
