"""How long care gaps stay open, from the log of their statuses, and how long reviews take."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import path_segment
from carelake.operators.conditions import is_closed

_DAY = 86_400_000_000


def days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in units of 24 hours, with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _DAY


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of ``value`` per ``keys`` as ``median``; of an even number, the mean of the middle two.

    NULL keys form groups, NULL values are left out. Values are counted per whole number first. Only the
    stretches that hold a middle value are then sorted, so no task needs all values of a group.
    """
    keys, same = list(keys), [F.col(f"v.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), F.floor(value).alias("_whole"))
    group = Window.partitionBy(*keys)
    counts = values.groupBy(*keys, "_whole").agg(F.count("*").alias("_n")).withColumns({
        "_before": F.coalesce(F.sum("_n").over(group.orderBy("_whole").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_all": F.sum("_n").over(group),
    })
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = counts.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low))
    near = values.alias("v").join(middle.alias("m"), [F.col("v._whole") == F.col("m._whole"), *same])
    near = near.select(*(f"v.{k}" for k in keys), "v._whole", "v._value", "m._before", "m._all")
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_whole").orderBy("_value"))
    return near.withColumn("_place", place).where((F.col("_place") == low) | (F.col("_place") == high)).groupBy(*keys).agg(F.avg("_value").alias("median"))


def gap_histories(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per gap path with an entry up to ``as_of``: when it was created and last changed, and whether it is closed then.

    If entries tie for the latest, one that closes the gap is enough.
    """
    entries = log.where(F.col("changedAt") <= F.lit(as_of)).select("path", "changedAt", is_closed("gapStatus").alias("closed"))
    last = F.max(F.struct("changedAt", "closed"))
    return entries.groupBy("path").agg(F.min("changedAt").alias("created"), last.alias("last")).select("path", "created", "last.*")


def gap_ageing(gaps: DataFrame, enriched: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per market and TIN: open gaps and their median age, closed gaps and their median time to close, gaps without history.

    ``enriched`` holds the market and TIN of gap paths; a gap counts once for each distinct pair it has.
    """
    keys = ["market", "tin"]
    places = enriched.select("path", "market", F.col("TIN").alias("tin")).distinct()
    days = F.when(F.col("closed"), days_between("created", "changedAt")).otherwise(days_between("created", F.lit(as_of)))
    rows = gaps.select("path").distinct().join(places, "path", "left").join(gap_histories(log, as_of), "path", "left").select(*keys, "closed", days.alias("days"))
    medians = exact_medians(rows.where("closed IS NOT NULL"), [*keys, "closed"], "days").groupBy(*keys).agg(
        F.max(F.when(~F.col("closed"), F.col("median"))).alias("median_open_days"), F.max(F.when(F.col("closed"), F.col("median"))).alias("median_days_to_close")
    )
    counts = rows.groupBy(*keys).agg(F.count_if(~F.col("closed")).alias("open_gaps"), F.count_if("closed").alias("closed_gaps"), F.count_if(F.col("closed").isNull()).alias("unlogged_gaps"))
    on = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return counts.alias("c").join(medians.alias("m"), on, "left").select("c.market", "c.tin", "open_gaps", "median_open_days", "closed_gaps", "median_days_to_close", "unlogged_gaps")


def reviewer_latency(latest: DataFrame, log: DataFrame) -> DataFrame:
    """Per reviewing provider: the time from a gap's creation to its latest feedback.

    A gap is measured if both times are known and the feedback is not earlier than the creation.
    """
    keys = ["patient_key", "hcc_key"]
    created = log.where("changedAt IS NOT NULL").groupBy(path_segment("path", 1).alias(keys[0]), path_segment("path", 3).alias(keys[1])).agg(F.min("changedAt").alias("created"))
    days = F.when(F.col("updateTimestamp") >= F.col("created"), days_between("created", "updateTimestamp"))
    rows = latest.join(created, keys, "left").select("userNpi", days.alias("days"))
    sums = rows.groupBy("userNpi").agg(
        F.count("days").alias("measured_gaps"), F.count_if(F.col("days").isNull()).alias("unmeasured_gaps"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    )
    medians = exact_medians(rows, ["userNpi"], "days").alias("m")
    joined = sums.alias("s").join(medians, F.col("s.userNpi").eqNullSafe(F.col("m.userNpi")), "left")
    return joined.select("s.userNpi", "measured_gaps", "unmeasured_gaps", "avg_days", F.col("m.median").alias("median_days"), "max_days")
