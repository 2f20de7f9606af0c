"""Distribution drift between a reference table and a current table.

Both sides are counted once into one small table: a row per feature and
distinct value, with its count on either side. Every statistic reads those
counts. KS and Wasserstein go through ``running_totals``; chi-square,
Jensen-Shannon and the proportion test compare the counts level by level.
``keys`` name further columns of the counts (such as the day of the current
side); every statistic is then computed per key. NULL and NaN values are
ignored by every test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormline.functions.stats import chi2_sf_udf, ks_pvalue_udf, normal_two_sided_udf
from stormline.operators.ordered import running_totals
from stormline.session import materialize
from stormline.spec import CATEGORICAL_FEATURES, NUMERIC_FEATURES

REFERENCE = "reference"
CURRENT = "current"
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_REFERENCE_ROWS = 1000


def side_values(
    df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES, keys: Sequence[str] = ()
) -> DataFrame:
    """(*keys, feature, kind, num, level) for every non-NULL value: ``num`` holds a number, ``level`` a category."""
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit("num").alias("kind"), F.col(f).cast("double").alias("num"), F.lit(None).cast("string").alias("level"))
        for f in numeric
    ] + [
        F.struct(F.lit(f).alias("feature"), F.lit("cat").alias("kind"), F.lit(None).cast("double").alias("num"), F.col(f).cast("string").alias("level"))
        for f in categorical
    ]
    return df.select(*keys, F.inline(F.array(*entries))).where((F.col("num").isNotNull() & ~F.isnan("num")) | F.col("level").isNotNull())


def side_counts(
    df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES, keys: Sequence[str] = ()
) -> DataFrame:
    """(*keys, feature, kind, num, level, n): how often each non-NULL value occurs.

    Values are counted before the shuffle, so a common one costs a row per task.
    """
    return side_values(df, numeric, categorical, keys).groupBy(*keys, "feature", "kind", "num", "level").agg(F.count(F.lit(1)).alias("n"))


def pair_counts(reference: DataFrame, current: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(*keys, feature, kind, num, level, n_ref, n_cur) from both sides' rows of values, each standing for ``n`` of them."""
    none = F.lit(0).cast("bigint")
    both = reference.withColumns({"n_ref": F.col("n"), "n_cur": none}).drop("n").unionByName(
        current.withColumns({"n_ref": none, "n_cur": F.col("n")}).drop("n")
    )
    return both.groupBy(*keys, "feature", "kind", "num", "level").agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))


def value_counts(
    reference: DataFrame, current: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """The counts of two tables, as every statistic here reads them. Both sides are counted in one shuffle."""
    return pair_counts(*[side_values(side, numeric, categorical).withColumn("n", F.lit(1).cast("bigint")) for side in (reference, current)])


def cdf_statistics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per numeric feature with values on both sides: KS statistic and Wasserstein distance."""
    group = [*keys, "feature"]
    numeric = counts.where(F.col("kind") == "num").select(*group, "num", "n_ref", "n_cur")
    totals = running_totals(numeric, group, "num", ["n_ref", "n_cur"])
    f_ref = (F.col("n_ref_below") + F.col("n_ref")) / F.col("n_ref_total")
    f_cur = (F.col("n_cur_below") + F.col("n_cur")) / F.col("n_cur_total")
    gap = F.abs(f_ref - f_cur)
    return (
        totals.where((F.col("n_ref_total") > 0) & (F.col("n_cur_total") > 0))
        .groupBy(*group)
        .agg(
            F.max(gap).alias("ks_statistic"),
            F.sum(F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("num"))).otherwise(0.0)).alias("distance"),
            F.max("n_ref_total").alias("n1"),
            F.max("n_cur_total").alias("n2"),
        )
    )


def reference_spread(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Population standard deviation of each numeric feature's reference values."""
    group, n, x = [*keys, "feature"], F.col("n_ref"), F.col("num")
    seen = counts.where((F.col("kind") == "num") & (n > 0))
    means = seen.groupBy(*group).agg((F.sum(n * x) / F.sum(n)).alias("_mean"))
    return seen.join(means, group).groupBy(*group).agg(F.sqrt(F.sum(n * F.pow(x - F.col("_mean"), 2)) / F.sum(n)).alias("ref_std"))


def ks_table(cdf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    en = F.col("n1") * F.col("n2") / (F.col("n1") + F.col("n2"))
    p = ks_pvalue_udf(F.col("ks_statistic"), en.cast("double"))
    return cdf.select(*keys, "feature", F.col("ks_statistic").alias("statistic"), p.alias("p_value")).withColumn(
        "drift_detected", F.col("p_value") <= P_VALUE_THRESHOLD
    )


def wasserstein_table(cdf: DataFrame, spread: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (
        cdf.join(spread, [*keys, "feature"], "left")
        .select(
            *keys,
            "feature",
            "distance",
            (F.col("distance") / F.greatest(F.coalesce(F.col("ref_std"), F.lit(0.0)), F.lit(0.001))).alias("normalized"),
        )
        .withColumn("drift_detected", F.col("normalized") >= DISTANCE_THRESHOLD)
    )


def level_statistics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per feature: distinct values of both sides together, and the inputs of the chi-square, Jensen-Shannon and proportion tests."""
    group = [*keys, "feature"]
    tot = counts.groupBy(*group).agg(
        F.sum("n_ref").alias("tot_ref"),
        F.sum("n_cur").alias("tot_cur"),
        F.count(F.lit(1)).alias("k"),
        F.sum(F.when(F.col("n_ref") > 0, 1).otherwise(0)).alias("ref_levels"),
        F.sum(F.when((F.col("n_ref") == 0) & (F.col("n_cur") > 0), 1).otherwise(0)).alias("new_levels"),
    )
    j = counts.join(tot, group)
    p = F.col("n_ref") / F.nullif(F.col("tot_ref"), F.lit(0))
    q = F.col("n_cur") / F.nullif(F.col("tot_cur"), F.lit(0))
    m = (p + q) / 2
    expected = F.nullif(F.col("tot_cur") * p, F.lit(0.0))

    def kl_part(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x / m)).otherwise(0.0)

    # the smaller of at most two values: numeric order for numbers, text order otherwise
    order_key = F.struct(F.col("num"), F.col("level"))
    stats = j.groupBy(*group, "tot_ref", "tot_cur", "k", "ref_levels", "new_levels").agg(
        F.sum(F.when(F.col("n_ref") > 0, F.pow(F.col("n_cur") - expected, 2) / expected).otherwise(0.0)).alias("chi2"),
        F.sum(kl_part(p) + kl_part(q)).alias("_js2"),
        F.min_by(F.struct("n_ref", "n_cur"), order_key).alias("_smaller"),
    )
    return stats.select(
        *group,
        "tot_ref",
        "tot_cur",
        "k",
        "ref_levels",
        "new_levels",
        "chi2",
        F.sqrt(F.greatest(F.col("_js2") / 2, F.lit(0.0))).alias("js_distance"),
        F.col("_smaller.n_ref").alias("v_ref"),
        F.col("_smaller.n_cur").alias("v_cur"),
    )


def two_sided(stats: DataFrame) -> DataFrame:
    """Features with values on both sides, the only ones a test can compare."""
    return stats.where((F.col("tot_ref") > 0) & (F.col("tot_cur") > 0))


def chi_square_table(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    p = F.when(F.col("new_levels") > 0, F.lit(0.0)).otherwise(chi2_sf_udf(F.col("chi2"), (F.col("ref_levels") - 1).cast("double")))
    return two_sided(stats).select(*keys, "feature", F.col("chi2").alias("statistic"), p.alias("p_value")).withColumn(
        "drift_detected", F.col("p_value") < P_VALUE_THRESHOLD
    )


def jensen_shannon_table(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return two_sided(stats).select(*keys, "feature", F.col("js_distance").alias("distance")).withColumn(
        "drift_detected", F.col("distance") >= DISTANCE_THRESHOLD
    )


def proportion_table(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two-proportion z-test for features with at most two distinct values over both sides."""
    p1 = F.col("v_ref") / F.col("tot_ref")
    p2 = F.col("v_cur") / F.col("tot_cur")
    pooled = (F.col("v_ref") + F.col("v_cur")) / (F.col("tot_ref") + F.col("tot_cur"))
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("tot_ref") + F.lit(1.0) / F.col("tot_cur")))
    degenerate = (pooled <= 0) | (pooled >= 1)
    z = F.when(~degenerate, (p1 - p2) / se)
    small = two_sided(stats).where(F.col("k") <= 2).select(*keys, "feature", z.alias("z"), degenerate.alias("_degenerate"))
    return small.select(
        *keys,
        "feature",
        F.abs("z").alias("abs_z"),
        F.when(F.col("_degenerate"), F.lit(1.0)).otherwise(normal_two_sided_udf(F.col("z"))).alias("p_value"),
    ).withColumn("drift_detected", F.col("p_value") < P_VALUE_THRESHOLD)


def drift_table(
    counts: DataFrame,
    reference_rows: int,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Pick a test per tracked feature, run it alone and report score, threshold and verdict.

    Reference of at most 1,000 rows: numeric with more than 5 distinct values
    -> ks; at most 2 -> z; else chisquare. Larger reference: numeric with more
    than 5 -> wasserstein (normalized); else jensenshannon. ``groups`` holds
    the distinct keys of a table per key; ``counts`` then has the same columns.
    """
    keys = [] if groups is None else groups.columns
    group = [*keys, "feature"]
    features = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(kind).alias("kind")) for kind, names in (("num", numeric), ("cat", categorical)) for f in names])
    tracked = (counts.sparkSession.range(1).select() if groups is None else groups).select(*keys, F.inline(features))
    distinct = counts.groupBy(*group).agg(F.count(F.lit(1)).alias("k"))
    k = F.coalesce(F.col("k"), F.lit(0))
    ordered = (F.col("kind") == "num") & (k > 5)
    small = reference_rows <= SMALL_REFERENCE_ROWS
    test = F.when(ordered, "ks").when(k <= 2, "z").otherwise("chisquare") if small else F.when(ordered, "wasserstein").otherwise("jensenshannon")
    chosen = tracked.join(distinct, group, "left").select(*group, "kind", test.alias("test"))

    def tested_by(*tests: str) -> DataFrame:
        return counts.join(chosen.where(F.col("test").isin(*tests)).select(*group), group, "left_semi")

    def scores(table: DataFrame, score: str) -> DataFrame:
        return table.select(*group, F.col(score).alias("score"), "drift_detected")

    if small:
        found = scores(ks_table(cdf_statistics(tested_by("ks"), keys), keys), "p_value")
        found = found.unionByName(scores(proportion_table(level_statistics(tested_by("z"), keys), keys), "p_value"))
        found = found.unionByName(scores(chi_square_table(level_statistics(tested_by("chisquare"), keys), keys), "p_value"))
    else:
        by_value = tested_by("wasserstein")
        found = scores(wasserstein_table(cdf_statistics(by_value, keys), reference_spread(by_value, keys), keys), "normalized")
        found = found.unionByName(scores(jensen_shannon_table(level_statistics(tested_by("jensenshannon"), keys), keys), "distance"))
    return chosen.join(found, group, "left").select(
        *group,
        "kind",
        "test",
        "score",
        F.lit(P_VALUE_THRESHOLD if small else DISTANCE_THRESHOLD).alias("threshold"),
        F.coalesce("drift_detected", F.lit(False)).alias("drift_detected"),
    )


def group_distances(reference: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(*keys, feature, distance): Wasserstein distance of every group of the current side from one reference.

    Both sides are ``side_counts`` of numbers. The distance is the area between
    both sides' values as functions of rank. A group's value x holds a stretch of
    reference ranks; the reference is below x up to x's own rank and above it from
    there on, so the sums of the reference's values up to three ranks give the area
    beside the stretch. Each sum is looked up in one table of running totals,
    whatever the number of groups.
    """
    group = [*keys, "feature"]
    own = running_totals(current.select(*group, "num", "n"), group, "num", ["n"])
    none = F.lit(0).cast("bigint")
    values = reference.select("feature", "num", F.col("n").alias("ranks")).unionByName(current.select("feature", "num", none.alias("ranks")))
    values = values.groupBy("feature", "num").agg(F.sum("ranks").alias("ranks")).withColumn("total", F.col("ranks") * F.col("num"))
    by_value = running_totals(values, ["feature"], "num", ["ranks", "total"])
    rank, total = F.col("ranks_below") + F.col("ranks"), F.col("total_below") + F.col("total")
    found = by_value.select("feature", "num", rank.alias("rank"), total.alias("below"), F.col("ranks_total").alias("n_ref"))

    def place(share: Column) -> Column:
        return F.col("n_ref") * share / F.col("n_total")

    placed = own.join(found.where("n_ref > 0"), ["feature", "num"]).withColumns({"first": place(F.col("n_below")), "end": place(F.col("n_below") + F.col("n"))})
    inside = (F.col("rank") > F.col("first")) & (F.col("rank") < F.col("end"))
    turn = F.least(F.greatest("rank", "first"), "end")
    area = F.col("num") * (2 * turn - F.col("first") - F.col("end")) - F.when(inside, 2 * F.col("below")).otherwise(0.0)
    # the sums up to both ends of a stretch; those of neighbours cancel out unless the sides cross there
    ends = F.array(
        F.struct(F.col("first").alias("at"), F.when(F.col("rank") <= F.col("first"), -1).otherwise(1).alias("times")),
        F.struct(F.col("end").alias("at"), F.when((F.col("rank") >= F.col("end")) & (F.col("rank") > F.col("first")), -1).otherwise(1).alias("times")),
    )
    asked = materialize(placed.select(*group, F.inline(ends)).groupBy(*group, "at").agg(F.sum("times").alias("times")).where("times != 0 AND at > 0"), "rank-sums")

    # the reference's value rises by ``step`` at each rank, so its sum up to rank r is the sum of step * (r - at)
    rises = by_value.where(F.col("next_value").isNotNull()).select("feature", rank.cast("double").alias("at"), (F.col("next_value") - F.col("num")).alias("step"))
    start = values.groupBy("feature").agg(F.lit(0.0).alias("at"), F.min("num").alias("step"))
    steps = rises.unionByName(start).unionByName(asked.select("feature", "at", F.lit(0.0).alias("step")))
    steps = steps.groupBy("feature", "at").agg(F.sum("step").alias("step")).withColumn("moment", F.col("step") * F.col("at"))
    by_rank = running_totals(steps, ["feature"], "at", ["step", "moment"])
    sums = by_rank.select("feature", "at", ((F.col("step_below") + F.col("step")) * F.col("at") - F.col("moment_below") - F.col("moment")).alias("sum"))
    parts = placed.groupBy(*group).agg(F.sum(area).alias("area"), F.max("n_ref").alias("n_ref"))
    parts = parts.unionByName(asked.join(sums, ["feature", "at"]).groupBy(*group).agg(F.sum(F.col("times") * F.col("sum")).alias("area")), allowMissingColumns=True)
    # rounding can leave equal sides a little below zero
    return parts.groupBy(*group).agg(F.greatest(F.sum("area") / F.max("n_ref"), F.lit(0.0)).alias("distance"))


def group_drift_table(reference: DataFrame, current: DataFrame, reference_rows: int, groups: DataFrame) -> DataFrame:
    """The ``drift_table`` of every group of the current side against one reference, both as ``side_counts``.

    Numbers with many values meet the reference once for all groups. Only categories,
    numbers of few values and small references are counted anew beside each group.
    """
    keys = groups.columns
    many = reference.where(F.col("kind") == "num").groupBy("feature").agg(F.count(F.lit(1)).alias("k")).where("k > 5")
    wide = [] if reference_rows <= SMALL_REFERENCE_ROWS else sorted(r["feature"] for r in many.collect())
    is_wide = F.col("feature").isin(wide)
    counts = materialize(pair_counts(reference.where(~is_wide).crossJoin(F.broadcast(groups)), current.where(~is_wide), keys), "group-counts")
    table = drift_table(counts, reference_rows, [f for f in NUMERIC_FEATURES if f not in wide], groups=groups)
    if not wide:
        return table
    spread = reference_spread(reference.where(is_wide).withColumnRenamed("n", "n_ref"))
    distances = group_distances(reference.where(is_wide), current.where(is_wide), keys)
    scores = distances.join(F.broadcast(spread), "feature").select(*keys, "feature", (F.col("distance") / F.greatest("ref_std", F.lit(0.001))).alias("score"))
    tracked = groups.select(*keys, F.explode(F.array(*map(F.lit, wide))).alias("feature"))
    found = tracked.join(scores, [*keys, "feature"], "left").select(
        *keys,
        "feature",
        F.lit("num").alias("kind"),
        F.lit("wasserstein").alias("test"),
        "score",
        F.lit(DISTANCE_THRESHOLD).alias("threshold"),
        F.coalesce(F.col("score") >= DISTANCE_THRESHOLD, F.lit(False)).alias("drift_detected"),
    )
    return table.unionByName(found)


def histograms(counts: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Per feature, side and non-empty bucket: n_values and share of that side's values.

    Numeric: equal-width buckets over [min, max] of both sides together.
    Categorical: one bucket per level.
    """
    totals = counts.groupBy("feature").agg(
        F.min("num").alias("_min"), F.max("num").alias("_max"), F.sum("n_ref").alias("_ref"), F.sum("n_cur").alias("_cur")
    )
    lo, hi, is_num = F.col("_min"), F.col("_max"), F.col("kind") == "num"
    width = (hi - lo) / n_buckets
    idx = F.when(hi > lo, F.least(F.floor(n_buckets * (F.col("num") - lo) / (hi - lo)), F.lit(n_buckets - 1))).otherwise(F.lit(0))
    buckets = counts.join(totals, "feature").groupBy(
        "feature",
        F.when(is_num, idx.cast("string")).otherwise(F.col("level")).alias("bucket"),
        F.when(is_num, lo + idx * width).alias("lower"),
        F.when(is_num, F.when(hi > lo, lo + (idx + 1) * width).otherwise(hi)).alias("upper"),
        "_ref",
        "_cur",
    ).agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))
    sides = F.array(
        *[F.struct(F.lit(side).alias("side"), F.col(n).alias("n_values"), (F.col(n) / F.nullif(F.col(total), F.lit(0))).alias("share"))
          for side, n, total in ((REFERENCE, "n_ref", "_ref"), (CURRENT, "n_cur", "_cur"))]
    )
    return buckets.select("feature", "bucket", "lower", "upper", F.inline(sides)).where(F.col("n_values") > 0).select(
        "feature", "side", "bucket", "lower", "upper", "n_values", "share"
    )


def drift_reference(reference: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Mean, sample std, min, max and count of each numeric feature with a value (before any filling)."""
    aggs = []
    for f in numeric:
        c = F.col(f).cast("double")
        c = F.when(~F.isnan(c), c)
        aggs += [F.avg(c).alias(f"{f}__mean"), F.stddev_samp(c).alias(f"{f}__std"), F.min(c).alias(f"{f}__min"), F.max(c).alias(f"{f}__max"), F.count(c).alias(f"{f}__n")]
    row = reference.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__mean").alias("mean"),
                F.col(f"{f}__std").alias("std"),
                F.col(f"{f}__min").alias("min"),
                F.col(f"{f}__max").alias("max"),
                F.col(f"{f}__n").alias("n_values"),
            )
            for f in numeric
        ]
    )
    return row.select(F.inline(entries)).where(F.col("n_values") > 0)


def mean_shift(reference_stats: DataFrame, current: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, keys: Sequence[str] = ()) -> DataFrame:
    """z = |batch mean - reference mean| / reference std: >= 3.5 alert, >= 2 warn, else ok.

    Only features whose reference std is > 0; a feature with no current value
    gets z NULL and 'ok'. ``keys`` groups the current side (e.g. by day).
    """
    means = current.groupBy(*keys).agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in numeric])
    long = means.select(*keys, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("batch_mean")) for f in numeric])))
    ref = reference_stats.where(F.col("std") > 0).select("feature", "mean", "std")
    j = long.join(ref, "feature")
    z = F.abs(F.col("batch_mean") - F.col("mean")) / F.col("std")
    status = F.when(z >= 3.5, "alert").when(z >= 2, "warn").otherwise("ok")
    return j.select(*keys, "feature", "batch_mean", z.alias("z"), F.coalesce(status, F.lit("ok")).alias("status"))
