"""Number of vehicles in service over any range of days, from small daily summaries.

A summary holds a HyperLogLog sketch of the day's vehicle ids. Sketches merge
without counting a vehicle twice, which daily numbers cannot do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.functions import utc_day_of_epoch

# 2**14 registers of the sketch: a standard error below 1%.
SKETCH_BITS = 14


def daily_fleet_summaries(positions: DataFrame) -> DataFrame:
    """``day, positions, vehicles``: rows per UTC day of the feed time, and the sketch of their vehicle ids."""
    return (positions.where(F.col("feed_timestamp").isNotNull())
            .groupBy(utc_day_of_epoch(F.col("feed_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("positions"), F.hll_sketch_agg("vehicle_id", F.lit(SKETCH_BITS)).alias("vehicles")))


def fleet_size_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated number of different vehicles per week (from Monday), calendar month and over all days."""
    def period(name: str, start):
        return F.struct(F.lit(name).alias("period"), start.cast("date").alias("start"))

    periods = F.array(period("week", F.date_trunc("week", "day")), period("month", F.trunc("day", "month")),
                      period("all", F.lit(None)))
    return (summaries.withColumn("_period", F.explode(periods)).groupBy("_period.period", "_period.start")
            .agg(F.min("day").alias("_earliest"), F.count(F.lit(1)).alias("days"), F.sum("positions").alias("positions"),
                 F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_estimate"))
            .select("period", F.coalesce("start", "_earliest").alias("first_day"), "days", "positions", "vehicles_estimate"))
