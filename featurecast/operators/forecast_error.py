"""Forecast error against reports of actual sales that arrive late and are corrected.

A report holds from the first Monday after it arrived until the first Monday at
which a later report on the same request revision is known. Reports are summed
by the pair of Mondays between which they hold, and only these few sums are
spread over the weeks. No report is joined to every week, and nothing is ever
subtracted, so a report with an absurd number leaves no trace once corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecast.functions.cells import read_target
from featurecast.session import cut_lineage

KEYS = ["request_id", "revision"]


def error_summary(scored: DataFrame, by: str) -> DataFrame:
    """n, mean_actual, mean_outcome, mse and the variance of the actuals (baseline_mse) per group."""
    error = F.col("outcome") - F.col("actual")
    return scored.groupBy(by).agg(
        F.count("*").alias("n"), F.avg("actual").alias("mean_actual"), F.avg("outcome").alias("mean_outcome"),
        F.avg(error * error).alias("mse"), F.var_pop("actual").alias("baseline_mse"))


def next_monday(time: str) -> Column:
    """The date of the first Monday, 00:00 UTC, later than a time."""
    return F.next_day(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")), "Mon")


def error_by_week(outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """known_by, n, mean_actual, mean_outcome and mse for every Monday from the first report on.

    ``outcomes`` holds one outcome per request revision; ``reports`` report_id,
    reported_at, request_id, revision and quantity. Reports count if their
    quantity is a finite number and their request revision has an outcome. The
    latest report before a Monday is the one that is known then, ties going to
    the highest report_id.
    """
    counted = (reports.select(*KEYS, "report_id", "reported_at", read_target("quantity").alias("actual"))
               .filter(F.col("actual").isNotNull() & F.col("reported_at").isNotNull()).join(outcomes.select(*KEYS, "outcome"), KEYS)
               .withColumn("since", next_monday("reported_at")))
    # Of the reports that become known on the same Monday, only the latest is ever seen.
    known = counted.groupBy(*KEYS, "since").agg(
        F.max_by(F.struct("actual", "outcome"), F.struct("reported_at", "report_id")).alias("last"))
    later = Window.partitionBy(*KEYS).orderBy("since")
    held = known.select("since", F.lead("since").over(later).alias("until"), "last.*")
    error = F.col("outcome") - F.col("actual")
    sums = cut_lineage(held.groupBy("since", "until").agg(
        F.count("*").alias("n"), F.sum("actual").alias("actual"), F.sum("outcome").alias("outcome"), F.sum(error * error).alias("error")))
    last = F.lit(sums.agg(F.max("since")).first()[0]).cast("date")
    weeks = sums.withColumn("known_by", F.explode(F.sequence(
        F.col("since"), F.coalesce(F.date_sub("until", 7), last), F.expr("interval 7 days"))))
    n = F.sum("n")
    return weeks.groupBy("known_by").agg(
        n.alias("n"), (F.sum("actual") / n).alias("mean_actual"), (F.sum("outcome") / n).alias("mean_outcome"),
        (F.sum("error") / n).alias("mse"))
