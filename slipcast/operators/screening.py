"""How closely features follow the target, and how far their values shift between two sets of segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.session import shared_dir


def running_totals(groups: DataFrame, order: list[str], counts: list[str]) -> DataFrame:
    """Adds ``<count>_upto`` for each of ``counts``: its sum over all rows up to this one in ``order``, which must be unique.

    Rows are range-partitioned, so a task holds one range; one row of totals for each range carries
    the sums from range to range. The checkpoint fixes which rows a range holds.
    """
    shared_dir(groups.sparkSession)  # makes sure a checkpoint folder is set
    placed = groups.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}") for c in counts])
    before = totals.select("_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in counts])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [(F.col(f"_{c}") + F.sum(c).over(within)).alias(f"{c}_upto") for c in counts]
    return placed.join(F.broadcast(before), "_range").select(*groups.columns, *sums)


def screen_features(training: DataFrame, probe: DataFrame, names: list[str]) -> DataFrame:
    """feature, train_values, probe_values, spearman and ks, one row for each of ``names``.

    ``spearman`` is the rank correlation with ``target`` over the training rows where the feature is
    known; ``ks`` is the largest distance between the two sets' cumulative shares. Each is NULL where
    it is undefined: without two different values, or with an empty set.
    """
    values = [F.col(n).cast("double").alias(n) for n in names]
    train = training.select("target", *values).unpivot("target", names, "feature", "value").where(F.col("value").isNotNull())
    other = probe.select(*values).unpivot([], names, "feature", "value").where(F.col("value").isNotNull())
    both = train.select("feature", "value", F.lit(1).alias("t"), F.lit(0).alias("p")).unionByName(
        other.select("feature", "value", F.lit(0).alias("t"), F.lit(1).alias("p"))
    )
    by_value = running_totals(both.groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("p").alias("p")), ["feature", "value"], ["t", "p"])
    by_target = running_totals(train.groupBy("feature", "target").agg(F.count(F.lit(1)).alias("n")), ["feature", "target"], ["n"])

    # One row for each feature: its totals, and the sums of the features before it.
    sizes = by_value.groupBy("feature").agg(
        F.sum("t").alias("train_values"), F.sum("p").alias("probe_values"),
        F.min(F.col("t_upto") - F.col("t")).alias("t0"), F.min(F.col("p_upto") - F.col("p")).alias("p0"),
    )
    share = lambda upto, start, n: (F.col(upto) - F.col(start)) / F.nullif(F.col(n), F.lit(0))
    gap = F.abs(share("t_upto", "t0", "train_values") - share("p_upto", "p0", "probe_values"))
    shifts = by_value.join(F.broadcast(sizes), "feature").groupBy("feature", "train_values", "probe_values").agg(F.max(gap).alias("ks"))

    # Equal values share their mean rank. Ranks go on from feature to feature, which no correlation notices.
    ranks = train.join(by_value.select("feature", "value", (F.col("t_upto") - (F.col("t") - 1) / 2).alias("r")), ["feature", "value"]).join(
        by_target.select("feature", "target", (F.col("n_upto") - (F.col("n") - 1) / 2).alias("s")), ["feature", "target"]
    )
    varied = (F.min("r") < F.max("r")) & (F.min("s") < F.max("s"))
    # ``corr`` fails on a constant column, so the quotient is written out.
    quotient = F.try_divide(F.covar_pop("r", "s"), F.stddev_pop("r") * F.stddev_pop("s"))
    follows = ranks.groupBy("feature").agg(F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), quotient))).alias("spearman"))

    wanted = training.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("train_values", "probe_values")]
    return wanted.join(shifts, "feature", "left").join(follows, "feature", "left").select("feature", *counts, "spearman", "ks")
