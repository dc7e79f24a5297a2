"""Punctuality of flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE = 15  # minutes


def delay_report(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and departure delays per carrier and month, with subtotals per carrier, per
    month and over all (their other keys are null).

    Flights first shrink to their number per carrier, month and delay. Subtotals and exact percentiles
    come from these rows, so a group is never larger than the number of different delays.
    """
    delay = F.when(~F.isnan("dep_delay"), F.col("dep_delay"))
    counts = (flights.groupBy("carrier", F.trunc("fl_date", "month").alias("month"), delay.alias("delay"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = (counts.cube("carrier", "month").agg(F.grouping_id().alias("level"), F.sum("n").alias("flights")))
    by_delay = (counts.groupingSets([["carrier", "month", "delay"], ["carrier", "delay"], ["month", "delay"], ["delay"]],
                                    "carrier", "month", "delay")
                .agg(F.sum("n").alias("n"), F.grouping_id().alias("level")))
    group = Window.partitionBy("level", "carrier", "month")
    known = (by_delay.where("delay is not null").withColumn("total", F.sum("n").over(group))
             .withColumn("up_to", F.sum("n").over(group.orderBy("delay"))))

    def percentile(p: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= p * F.col("total"), F.col("delay")))

    delays = known.groupBy((F.col("level") / 2).cast("long").alias("level"), "carrier", "month").agg(
        F.sum("n").alias("flown"), (F.sum(F.col("n") * F.col("delay")) / F.sum("n")).alias("mean_delay"),
        percentile(50).alias("median_delay"), percentile(95).alias("p95_delay"),
        (F.sum(F.when(F.col("delay") >= LATE, F.col("n")).otherwise(0)) / F.sum("n")).alias("late_share"))
    same = [totals[c].eqNullSafe(delays[c]) for c in ("level", "carrier", "month")]
    return totals.join(delays, same, "left").select(
        totals["carrier"], totals["month"], "flights", (F.col("flights") - F.coalesce("flown", F.lit(0))).alias("cancelled"),
        "mean_delay", "median_delay", "p95_delay", "late_share")
