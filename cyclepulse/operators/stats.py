"""Aggregations: segment statistics, exact and approximate quantiles, quantile cuts.

Exact quantiles at scale
------------------------
Spark's built-in ``percentile`` merges every distinct value of a group into one task,
which does not survive groups of billions of trips. ``quantiles_from_histogram``
computes the same interpolated quantiles without ever holding a group in one place:

1. a value histogram ``(keys, value, count)``: one shuffle, with map-side combining,
   so a value repeated a billion times is one row;
2. counts per log-scale bucket of the value (values within about 0.1% share a
   bucket), a small table whose running count per group locates the bucket holding
   each target rank;
3. each of those buckets is cut again into equal parts between its own smallest and
   largest value, however many distinct values crowd in it, and only the histogram rows
   of the parts that hold a target rank are sorted, to read off the exact values there,
   which are then interpolated as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

# Log-scale buckets per unit of ln(1 + |x|): neighbouring bucket edges differ by 0.1%.
BUCKETS_PER_LOG_UNIT = 1000.0
# Equal parts that a bucket holding a target rank is cut into.
PARTS_PER_BUCKET = 4096


# Largest ln(1 + |x|) given its own bucket; beyond it (|x| > 8e307, or infinite)
# values share the last bucket, which keeps bucket numbers and edges finite.
LOG_CAP = 709.0


def _log_bucket(v: Column) -> Column:
    """A bucket number that never decreases as the value grows (negatives mirrored)."""
    s = F.lit(BUCKETS_PER_LOG_UNIT)
    cap = F.lit(LOG_CAP)
    pos = F.floor(F.least(F.log1p(v), cap) * s)
    neg = -F.floor(F.least(F.log1p(-v), cap) * s) - 1
    return F.when(v >= 0, pos).otherwise(neg).cast("long")


def _target_ranks(n: Column, probabilities: Sequence[float]) -> Column:
    """Array of (p, rank, is_upper) for the two ranks around position (n-1)·p."""
    out = []
    for p in probabilities:
        pos = (n - 1) * F.lit(float(p))
        out.append(F.struct(F.lit(float(p)).alias("p"), F.floor(pos).alias("rank"), F.lit(0).alias("up")))
        out.append(F.struct(F.lit(float(p)).alias("p"), F.ceil(pos).alias("rank"), F.lit(1).alias("up")))
    return F.array(*out)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"):
    """Join two tables on key columns, a null key matching a null key.

    The right side's keys are renamed first, so tables derived from the same source
    join without ambiguity; the result carries the left side's keys once.
    """
    keys = list(keys)
    renamed = right.withColumnsRenamed({k: f"_rk_{k}" for k in keys})
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _bucketed(hist: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """The histogram as (keys, _v, _c, _b): value, count and log bucket."""
    return hist.select(
        *keys, F.col(value).cast("double").alias("_v"), F.col(count).cast("long").alias("_c")
    ).withColumn("_b", _log_bucket(F.col("_v")))


def _parts_with_ranks(inside: DataFrame, keys: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """The rows of those parts of each bucket that hold a target rank.

    ``inside`` has the buckets' rows with their bucket's smallest and largest value and
    ``_start``, the rank at which it begins; in the result that is the rank at which their
    part begins.
    """
    share = (F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low"))
    part = F.least(F.floor(share * PARTS_PER_BUCKET), F.lit(PARTS_PER_BUCKET - 1))
    width = F.col("_high") - F.col("_low")
    cut = inside.withColumn(
        "_part", F.when((width > 0) & (width < float("inf")), part).otherwise(F.lit(0)).cast("long")
    )
    running = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        cut.groupBy(*keys, "_part")
        .agg(F.sum("_c").alias("_pc"), F.first("_start").alias("_from"), F.first("_n").alias("_n"))
        .withColumn("_end", F.col("_from") + F.sum("_pc").over(running))
        .withColumn("_begin", F.col("_end") - F.col("_pc"))
    )
    hit = F.exists(
        _target_ranks(F.col("_n"), ps), lambda t: (t["rank"] >= F.col("_begin")) & (t["rank"] < F.col("_end"))
    )
    wanted = parts.where(hit).select(*keys, "_part", "_begin")
    rows = join_on_keys(cut.drop("_start", "_low", "_high"), wanted, [*keys, "_part"])
    return rows.withColumnRenamed("_begin", "_start")


def _locate_quantiles(
    h: DataFrame, bucket_counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Quantiles from a bucketed histogram and its buckets (keys, _b, _bc, _low, _high):
    each one's count, smallest and largest value."""
    keys = list(keys)
    ps = [float(p) for p in probabilities]
    # Running count per group over the small bucket table locates the target buckets.
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = bucket_counts.withColumns(
        {"_end": F.sum("_bc").over(running), "_n": F.sum("_bc").over(by_key)}
    ).withColumn("_start", F.col("_end") - F.col("_bc"))
    hits = F.filter(
        _target_ranks(F.col("_n"), ps),
        lambda t: (t["rank"] >= F.col("_start")) & (t["rank"] < F.col("_end")),
    )
    targets = buckets.where(F.size(hits) > 0).select(*keys, "_b", "_start", "_n", "_low", "_high")

    # Sort only the parts of the target buckets (at most 2·len(ps) per group) with a rank.
    inside = join_on_keys(h.select(*keys, "_b", "_v", "_c"), targets, [*keys, "_b"])
    joined = _parts_with_ranks(inside, [*keys, "_b"], ps)
    in_bucket = Window.partitionBy(*keys, "_b", "_part").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = joined.withColumn("_r_end", F.col("_start") + F.sum("_c").over(in_bucket)).withColumn(
        "_r_start", F.col("_r_end") - F.col("_c")
    )
    found = F.filter(
        _target_ranks(F.col("_n"), ps),
        lambda t: (t["rank"] >= F.col("_r_start")) & (t["rank"] < F.col("_r_end")),
    )
    picks = ranked.select(*keys, "_v", "_n", F.inline(found))
    pairs = picks.groupBy(*keys, "p").agg(
        F.max(F.when(F.col("up") == 0, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("up") == 1, F.col("_v"))).alias("_hi_v"),
        F.max("_n").alias("_n"),
    )
    pos = (F.col("_n") - 1) * F.col("p")
    lo, hi = F.floor(pos), F.ceil(pos)
    interp = (hi - pos) * F.col("_lo_v") + (pos - lo) * F.col("_hi_v")
    quantile = F.when((lo == hi) | (F.col("_lo_v") == F.col("_hi_v")), F.col("_lo_v")).otherwise(interp)
    return pairs.select(*keys, F.col("p").cast("double").alias("p"), quantile.cast("double").alias("quantile"))


def quantiles_from_histogram(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Exact interpolated quantiles per key from a ``(keys, value, count)`` histogram.

    Returns ``(keys, p, quantile)``; the quantile sits at zero-based position
    (m-1)·p of the m sorted values, interpolated linearly between neighbours.
    """
    keys = list(keys)
    h = _bucketed(hist, keys, value, count)
    counts = h.groupBy(*keys, "_b").agg(
        F.sum("_c").alias("_bc"), F.min("_v").alias("_low"), F.max("_v").alias("_high")
    )
    return _locate_quantiles(h, counts, keys, probabilities)


def value_histogram(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """``(keys, value, count)`` over non-null, non-NaN values of a measure."""
    v = F.col(measure).cast("double")
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, v.alias("_value"))
        .agg(F.count(F.lit(1)).alias("_count"))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], measure: str, probabilities: Sequence[float]
) -> DataFrame:
    """Interpolated quantiles (position (m-1)·p) per key, one row per (key, p)."""
    hist = value_histogram(df, keys, measure)
    return quantiles_from_histogram(hist, keys, "_value", "_count", probabilities)


def _bucket_floor(b: Column) -> Column:
    """The lowest value a bucket can hold (inverse of ``_log_bucket`` at its edge)."""
    s = F.lit(BUCKETS_PER_LOG_UNIT)
    return F.when(b >= 0, F.expm1(b / s)).otherwise(-F.expm1((-b) / s))


def histogram_stats(hist: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """n, mean, max, min, sample sd (null for one row) and interpolated median per key,
    all from a ``(keys, value, count)`` histogram.

    One pass over the histogram sums, per log bucket, the counts and the first two
    powers of each value's distance to the bucket's edge (small numbers, so the sums
    keep their precision); the buckets then merge with the parallel-variance formula
    on a table of a few thousand rows per key. The median reads only the histogram
    rows of the bucket holding it (``quantiles_from_histogram``).
    """
    keys = list(keys)
    h = _bucketed(hist, keys, value, count)
    d = F.col("_v") - _bucket_floor(F.col("_b"))
    buckets = (
        h.withColumn("_d", d)
        .groupBy(*keys, "_b")
        .agg(
            F.sum("_c").alias("_n"),
            F.sum(F.col("_c") * F.col("_d")).alias("_s1"),
            F.sum(F.col("_c") * F.col("_d") * F.col("_d")).alias("_s2"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
        )
        .withColumns(
            {
                "_mean_b": _bucket_floor(F.col("_b")) + F.col("_s1") / F.col("_n"),
                "_m2_b": F.greatest(
                    F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_n"), F.lit(0.0)
                ),
            }
        )
    )
    by_key = Window.partitionBy(*keys)
    n = F.sum("_n").over(by_key)
    mean = F.sum(F.col("_n") * F.col("_mean_b")).over(by_key) / n
    merged = buckets.withColumns({"_tn": n, "_tmean": mean}).groupBy(*keys).agg(
        F.first("_tn").alias("n"),
        F.first("_tmean").alias("mean"),
        F.max("_max").alias("max"),
        F.min("_min").alias("min"),
        F.sum(F.col("_m2_b") + F.col("_n") * F.pow(F.col("_mean_b") - F.col("_tmean"), 2)).alias("_m2"),
    )
    counts = buckets.select(
        *keys, "_b", F.col("_n").alias("_bc"), F.col("_min").alias("_low"), F.col("_max").alias("_high")
    )
    median = _locate_quantiles(h, counts, keys, [0.5]).select(
        *keys, F.col("quantile").alias("median")
    )
    if keys:
        out = join_on_keys(merged, median, keys, "left")
    else:
        out = merged.withColumn("median", median.select("median").scalar())
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("_m2") / (F.col("n") - 1)))
    return out.select(
        *keys, F.col("n").cast("long").alias("n"), "mean", "max", "min", sd.alias("sd"), "median"
    )


def group_stats(
    df: DataFrame, keys: Sequence[str], measure: str, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Per key: n, mean, max, min, sd and median of a measure, nulls left out.

    Key combinations without rows give no row. With ``exact`` (the default) the input
    is read once, into a value histogram (one shuffle with map-side combining, so hot
    keys and repeated values collapse before it); every statistic follows from that
    histogram, and no group is ever gathered in one task. ``exact=False`` computes all
    six in a single aggregate with an approximate median (rank error about
    1/accuracy of the group) in bounded memory.
    """
    if exact:
        return histogram_stats(value_histogram(df, keys, measure), keys, "_value", "_count")
    m = F.col(measure)
    return (
        df.where(m.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(m).alias("mean"),
            F.max(m).cast("double").alias("max"),
            F.min(m).cast("double").alias("min"),
            F.stddev_samp(m).alias("sd"),
            F.percentile_approx(m, 0.5, accuracy).cast("double").alias("median"),
        )
    )


def approx_quantile_columns(
    measure: str, probabilities: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> list:
    """Approximate quantiles in bounded memory (rank error about 1/accuracy of the group)."""
    arr = F.percentile_approx(F.col(measure), [float(p) for p in probabilities], accuracy)
    return [arr[i].cast("double").alias(n) for i, n in enumerate(names)]


def quantile_threshold(df: DataFrame, measure: str, p: float):
    """Interpolated quantile of a whole column as a scalar-subquery column."""
    return exact_quantiles(df, [], measure, [p]).select("quantile").scalar()


def top_quantile(df: DataFrame, measure: str, p: float) -> DataFrame:
    """Rows at or above the whole-table quantile ``p`` of ``measure``, ties kept.

    The threshold is an uncorrelated scalar subquery evaluated once, not a join.
    """
    return df.where(F.col(measure) >= quantile_threshold(df, measure, p))


def approx_top_quantile(df: DataFrame, measure: str, p: float, accuracy: int = 10000) -> DataFrame:
    """As ``top_quantile`` with an approximate threshold, for very many rows."""
    t = df.agg(F.percentile_approx(F.col(measure), float(p), accuracy)).scalar()
    return df.where(F.col(measure) >= t)



def column_summary(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls and, for numeric columns, min, quartiles,
    mean and max over non-null, non-NaN values (quartiles at position (m-1)·p).

    The input is read once: every row is spread into one (column, is-null, value)
    entry per column and counted per distinct entry, so non-numeric columns collapse
    to two entries per task before the shuffle and numeric columns become a value
    histogram keyed by column. Every figure follows from that histogram.
    """
    fields = df.schema.fields
    numeric = {f.name for f in fields if isinstance(f.dataType, NumericType)}
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`{f.name}`").isNull().alias("_null"),
                (
                    F.col(f"`{f.name}`").cast("double")
                    if f.name in numeric
                    else F.lit(None).cast("double")
                ).alias("_v"),
            )
            for f in fields
        ]
    )
    hist = (
        df.select(F.inline(entries))
        .groupBy("column_name", "_null", "_v")
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    counts = hist.groupBy("column_name").agg(
        F.sum("_count").alias("n_rows"),
        F.sum(F.when(F.col("_null"), F.col("_count")).otherwise(F.lit(0))).alias("n_null"),
    )
    # Tied to the aggregate's count so the filter stays above the histogram and both
    # branches reuse its shuffle (a filter on grouping columns alone would be pushed
    # below it, into a second scan).
    is_value = ~F.col("_null") & F.col("_v").isNotNull() & ~F.isnan("_v")
    values = hist.where(F.when(is_value, F.col("_count") > 0).otherwise(F.lit(False)))
    h = _bucketed(values, ["column_name"], "_v", "_count")
    buckets = h.groupBy("column_name", "_b").agg(
        F.sum("_c").alias("_bc"),
        F.sum(F.col("_c") * (F.col("_v") - _bucket_floor(F.col("_b")))).alias("_s1"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    extremes = buckets.groupBy("column_name").agg(
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
        (
            F.sum(F.col("_bc") * _bucket_floor(F.col("_b")) + F.col("_s1")) / F.sum("_bc")
        ).alias("mean"),
    )
    edges = buckets.select("column_name", "_b", "_bc", F.col("_min").alias("_low"), F.col("_max").alias("_high"))
    q = _locate_quantiles(h, edges, ["column_name"], [0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
            for p, n in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]
        ]
    )
    columns = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "column_name string, data_type string"
    )
    out = columns
    for part in (counts, extremes, quart):
        out = out.join(part, "column_name", "left")
    return out.select(
        "column_name",
        "data_type",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
        *[F.col(c).cast("double").alias(c) for c in ["min", "q1", "median", "mean", "q3", "max"]],
    )
