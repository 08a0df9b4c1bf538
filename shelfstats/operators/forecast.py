"""Forecasting daily consumers from each source's own past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days to forecast, and as many known ones to check the forecast on.
AHEAD = 14
LEAST_DAYS = 2 * AHEAD
#: Weekdays count only as far as they differ by more than this many times what chance gives.
CHANCE = 3


def _spread(mean: Column) -> Column:
    """Squared differences of the weekday means from ``mean``, over all days."""
    return F.aggregate("weekdays", F.lit(0.0), lambda total, w: total + w.n * (w.mean - mean) * (w.mean - mean))


def daily_forecast(days: DataFrame) -> DataFrame:
    """``source, day, consumers, predicted`` for each source's last ``AHEAD`` days and the ``AHEAD`` after.

    ``days`` has one row per ``source, day`` without gaps; sources with fewer
    than ``LEAST_DAYS`` are left out.  The forecast for known days uses only
    the days before them, that for days to come uses all.

    A day's forecast is the source's mean, moved towards the mean of that
    weekday.  How far depends on how clearly weekdays differ: the more their
    means spread beyond what chance gives (an F ratio), the closer the forecast
    comes to them.  A source without a weekly rhythm gets its plain mean.
    """
    whole = Window.partitionBy("source")
    known = (days.select("source", "day", "consumers", F.max("day").over(whole).alias("last"),
                         F.count(F.lit(1)).over(whole).alias("n_days"))
             .where(F.col("n_days") >= LEAST_DAYS))
    past = (known.withColumn("held_back", F.explode(F.array(F.lit(0), F.lit(AHEAD))))
            .withColumn("until", F.date_sub("last", F.col("held_back")))
            .where(F.col("day") <= F.col("until")))
    by_weekday = past.groupBy("source", "until", F.weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("consumers").alias("mean"), F.var_pop("consumers").alias("variance"))
    fitted = (by_weekday.groupBy("source", "until")
              .agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
                   (F.sum(F.col("n") * F.col("variance")) / (F.sum("n") - 7)).alias("noise"),
                   F.sort_array(F.collect_list(F.struct("weekday", "n", "mean"))).alias("weekdays"))
              .withColumn("spread", _spread(F.col("mean")))
              .withColumn("share", F.when(F.col("spread") > 0, F.greatest(
                  F.lit(0.0), 1 - CHANCE * 6 * F.col("noise") / F.col("spread"))).otherwise(0.0)))
    ahead = fitted.withColumn("day", F.explode(F.sequence(F.date_add("until", 1), F.date_add("until", AHEAD))))
    usual = F.get("weekdays", F.weekday("day"))["mean"]
    predicted = F.greatest(F.lit(0.0), F.col("mean") + F.col("share") * (usual - F.col("mean")))
    return (ahead.select("source", "day", predicted.alias("predicted"))
            .join(known.select("source", "day", "consumers"), ["source", "day"], "left")
            .select("source", "day", "consumers", "predicted"))
