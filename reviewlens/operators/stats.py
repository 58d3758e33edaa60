"""Distribution and fit operators: histograms, least squares, confidence band.

Each operator first reduces its input with one distributed aggregate; only
one-row statistics are broadcast, so nothing grows with the data on the
driver or in a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.parsing import round_half_up
from reviewlens.operators.sizing import materialize


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    A constant column spans value +- 0.5.  A value's bin is the number of inner
    edges ``lo + i * ((hi - lo) / bins)`` (i = 1 .. bins-1) that are <= it, so
    bins are closed on the left and the last is closed on both sides.
    Output: bin INT, bin_lo, bin_hi, n; exactly ``bins`` rows, none when the
    column has no non-null values.

    The input is first reduced to (value, count) pairs by a partially
    aggregated ``groupBy`` and materialised (one row per distinct value);
    edges are computed from a one-row summary.
    """
    # (value, count) pairs are read three times below (range, binning, grid);
    # they are materialised once so the input plan runs once.
    values = materialize(df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("x")).count())
    summary = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    bounds = summary.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.col("lo") + i * width

    inner = F.sequence(F.lit(1), F.lit(bins - 1)) if bins > 1 else F.array().cast("array<int>")
    binned = (
        values.crossJoin(F.broadcast(bounds))
        .select(F.size(F.filter(inner, lambda i: edge(i) <= F.col("x"))).alias("bin"), "count")
        .groupBy("bin")
        .agg(F.sum("count").alias("n"))
    )
    grid = bounds.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi"
    ).select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("bin") == 0, F.col("lo")).otherwise(edge(F.col("bin"))).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"),
    )
    return grid.join(F.broadcast(binned), "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def fit_summary(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of least-squares sums over rows where both x and y are non-null.

    Columns: n, mx, my, sxx, syy, sxy, min_x, max_x.  Spark's ``regr_*``
    aggregates merge partial sums stably, so the plan is a single partial +
    final aggregate.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    both = df.select(xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return both.agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )


def fit_columns(summary: DataFrame) -> DataFrame:
    """Add slope, intercept, r and r2 to a ``fit_summary`` row.

    slope and intercept are null for fewer than two points or zero x spread;
    r and r2 also when the y spread is zero.  Never an error.
    """
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    r = F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return summary.withColumn("slope", slope).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mx")
    ).withColumn("r", r).withColumn("r2", F.col("r") * F.col("r"))


def least_squares(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept, r, r2 of y on x."""
    return fit_columns(fit_summary(df, x, y)).select("n", "slope", "intercept", "r", "r2")


def confidence_band(df: DataFrame, x: str, y: str, points: int = 100, z: float = 1.96) -> DataFrame:
    """Fitted line and its closed-form 95% band over an even grid of x.

    ``half = z * s * sqrt(1/n + (x - mx)^2 / Sxx)`` with residual standard
    error ``s = sqrt(SSE / (n - 2))`` and ``SSE = Syy - Sxy^2 / Sxx``.
    Output: i, x, fit, lower, upper; no rows when there are no points.
    """
    fit = fit_columns(fit_summary(df, x, y)).where(F.col("n") > 0)
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    gx = F.col("min_x") + F.col("i") * (F.col("max_x") - F.col("min_x")) / F.lit(float(points - 1))
    sse = F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0))
    s = F.sqrt(F.try_divide(sse, (F.col("n") - 2).cast("double")))
    spread = F.try_divide((F.col("gx") - F.col("mx")) ** 2, F.col("sxx"))
    half = F.lit(z) * s * F.sqrt(F.lit(1.0) / F.col("n") + spread)
    out = grid.select("i", gx.alias("gx"), "slope", "intercept", "n", "mx", "sxx", "syy", "sxy")
    out = out.withColumn("fit", F.col("intercept") + F.col("slope") * F.col("gx"))
    banded = F.col("fit").isNotNull() & (F.col("n") >= 3)
    return out.select(
        F.col("i").cast("int").alias("i"),
        F.col("gx").alias("x"),
        "fit",
        F.when(banded, F.col("fit") - half).alias("lower"),
        F.when(banded, F.col("fit") + half).alias("upper"),
    )


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition by ``order_by``.

    ``row_number() <= k`` is planned as a partial ``WindowGroupLimit`` before
    the shuffle, so a hot partition key sends at most k rows per task to the
    exchange instead of all of its rows.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def global_top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order_by`` with their rank 1..k.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and only those reach the final merge.  The rank is
    then numbered over those k rows.
    """
    from pyspark.sql.window import Window

    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def percent(n: Column, total: Column, digits: int = 1) -> Column:
    """100 * n / total rounded half up; null when total is 0 or null."""
    return F.when(total > 0, round_half_up(F.lit(100.0) * n / total, digits))
