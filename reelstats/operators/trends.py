"""Trend fitting: least-squares polynomials and robust LOESS, one curve per group.

Polynomial fits are distributed: each group's x is mapped to [-1, 1], the
Legendre-basis normal equations (sums of basis products) are accumulated with
ordinary partial aggregation over all points, and only the per-group 5 x 5
systems are solved in Python, one small row per group.  The fitted values are
then evaluated at each distinct x with JVM expressions.

LOESS smooths an already aggregated curve (one point per x).  Windows over each
series find every point's nearest neighbours, and joins and sums fit the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.session import ship_package

MAX_ORDER = 4
PERFECT_FIT = 1e-12  # median residual below which weights stay as they are


def _legendre(t: Column, order: int = MAX_ORDER) -> list[Column]:
    """Legendre polynomials P0..P4 of t as column expressions."""
    t2 = t * t
    basis = [F.lit(1.0), t, (3 * t2 - 1) / 2, (5 * t2 * t - 3 * t) / 2,
             (35 * t2 * t2 - 30 * t2 + 3) / 8]
    return basis[:order + 1]


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    half = (hi - lo) / 2
    return F.when(half > 0, (x - (lo + hi) / 2) / half).otherwise(F.lit(0.0))


def _solve(batches):
    """Solve each group's normal equations; one output row per input row."""
    k = MAX_ORDER + 1
    for pdf in batches:
        coefs = np.zeros((len(pdf), k))
        for row in range(len(pdf)):
            degree = int(min(pdf["order"].iat[row], pdf["d"].iat[row] - 1))
            if degree < 0:
                continue
            m = degree + 1
            gram = np.empty((m, m))
            for i in range(m):
                for j in range(m):
                    a, b = min(i, j), max(i, j)
                    gram[i, j] = pdf[f"g{a}{b}"].iat[row]
            rhs = np.array([pdf[f"b{i}"].iat[row] for i in range(m)])
            coefs[row, :m] = np.linalg.lstsq(gram, rhs, rcond=None)[0]
        out = pdf.drop(columns=[c for c in pdf.columns if c[0] in "gb" and c[1:].isdigit()])
        for i in range(k):
            out[f"c{i}"] = coefs[:, i]
        yield out


def poly_trend(df: DataFrame, x: str, y: str, order: int = MAX_ORDER,
               by: Sequence[str] = ()) -> DataFrame:
    """Least-squares polynomial of ``y`` on ``x`` per group, evaluated at each distinct x.

    The degree is min(order, distinct x - 1), so groups with few distinct x
    interpolate their per-x means.  Columns: by..., x, fitted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    by = list(by)
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).alias("_x"), F.col(y).cast("double").alias("_y"))
    bounds = pts.groupBy(*by).agg(F.min("_x").cast("double").alias("_lo"),
                                  F.max("_x").cast("double").alias("_hi"),
                                  F.count_distinct("_x").alias("d"))
    if by:
        scaled = pts.join(bounds, by)
    else:
        whole = bounds.select(F.struct("_lo", "_hi", "d")).scalar().alias("whole")
        scaled = pts.select("*", whole).select("_x", "_y", "whole.*")
    p = _legendre(_scaled(F.col("_x").cast("double"), F.col("_lo"), F.col("_hi")))
    sums = []
    for i in range(MAX_ORDER + 1):
        for j in range(i, MAX_ORDER + 1):
            sums.append(F.sum(p[i] * p[j]).alias(f"g{i}{j}"))
        sums.append(F.sum(p[i] * F.col("_y")).alias(f"b{i}"))
    normal = (scaled.groupBy(*by, "_lo", "_hi", "d").agg(*sums)
              .withColumn("order", F.lit(order)))
    out_schema = T.StructType(
        [f for f in normal.schema.fields if not (f.name[0] in "gb" and f.name[1:].isdigit())]
        + [T.StructField(f"c{i}", T.DoubleType()) for i in range(MAX_ORDER + 1)])
    ship_package(df.sparkSession)
    coefs = normal.mapInPandas(_solve, out_schema)
    xs = pts.select(*by, "_x").distinct()
    if by:
        at = xs.join(coefs, by)
    else:
        fit = coefs.select(F.struct("_lo", "_hi", *[f"c{i}" for i in range(MAX_ORDER + 1)])).scalar()
        at = xs.select("*", fit.alias("fit")).select("_x", "fit.*")
    basis = _legendre(_scaled(F.col("_x").cast("double"), F.col("_lo"), F.col("_hi")))
    fitted = basis[0] * F.col("c0")
    for i in range(1, MAX_ORDER + 1):
        fitted = fitted + basis[i] * F.col(f"c{i}")
    return at.select(*by, F.col("_x").alias(x), fitted.alias("fitted"))


def neighbour_pairs(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each point of a series with its ``k`` nearest ones: by..., i, j, dx, y, near (tricube weight).

    ``points`` has by..., i (position by x, from 1), x, y and k.  The nearest points are a run of
    positions.  Going right, it moves by one wherever the point after it gets nearer than its first,
    so a running count over these places and the points together gives every run's start.
    """
    by = list(by)
    after = points.select(*by, (F.col("i") - F.col("k")).alias("i"), F.col("x").alias("entering")).filter("i > 0")
    moves = points.join(after, [*by, "i"]).select(*by, (F.col("x") + F.col("entering")).alias("at"), F.lit(1).alias("move"))
    places = points.select(*by, (2 * F.col("x")).alias("at"), F.lit(0).alias("move"), "i", "x", "k")
    so_far = Window.partitionBy(*by).orderBy("at", "move").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (places.unionByName(moves, allowMissingColumns=True)
            .withColumn("first", F.sum("move").over(so_far) + 1).filter("move = 0"))
    pairs = (runs.select(*by, "i", F.col("x").alias("at"), F.explode(F.expr("sequence(first, first + k - 1)")).alias("j"))
             .join(points.select(*by, F.col("i").alias("j"), "x", "y"), [*by, "j"])
             .select(*by, "i", "j", (F.col("x") - F.col("at")).alias("dx"), "y"))
    share = F.try_divide(F.abs("dx"), F.max(F.abs("dx")).over(Window.partitionBy(*by, "i")))
    return pairs.withColumn("near", F.coalesce(F.pow(1 - F.pow(share, 3), 3), F.lit(1.0)))


def fit_lines(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fits each point by the weighted line through its neighbours: by..., i, y, trust, fitted.

    A pair weighs ``near`` times ``trust``, the weight of the neighbour's own value.
    """
    weight, off = F.col("near") * F.col("trust"), F.col("dx") - F.col("dx_mean")
    point = Window.partitionBy(*by, "i")
    mean = lambda value: F.sum(weight * F.col(value)).over(point) / F.sum(weight).over(point)
    own = lambda value: F.max(F.when(F.col("i") == F.col("j"), F.col(value))).alias(value)
    slope = F.try_divide(F.sum(weight * off * (F.col("y") - F.col("y_mean"))), F.sum(weight * off * off))
    return (pairs.withColumns({"dx_mean": mean("dx"), "y_mean": mean("y")}).groupBy(*by, "i")
            .agg(own("y"), own("trust"), (F.first("y_mean") - F.coalesce(slope, F.lit(0.0)) * F.first("dx_mean")).alias("fitted")))


def loess_trend(curve: DataFrame, x: str, y: str, bandwidth: float = 0.25,
                robust_iters: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Robust LOESS of an aggregated curve (one point per x), one series per group.

    Each point is fitted by a line through its k = max(2, floor(bandwidth * points)) nearest ones,
    itself included, with tricube weights by distance; of two equally near ones the smaller x
    counts.  Then ``robust_iters`` passes give large residuals less weight by the bisquare rule
    (Cleveland 1979).  A residual of six medians or more leaves a weight of 1e-12.

    Pairs of neighbours are spread over tasks, so a series may be long.  Points are not weighted
    by any count column; rows without x or y are left out.  Columns: by..., x, fitted.
    """
    names = [f"by{n}" for n in range(len(by))] or ["by0"]
    series = [F.col(c).alias(n) for c, n in zip(by, names)] or [F.lit(0).alias("by0")]
    whole = Window.partitionBy(*names)
    points = (curve.select(*series, F.col(x).alias("shown"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
              .dropna(subset=["x", "y"])
              .withColumns({"i": F.row_number().over(whole.orderBy("x")).cast("long"), "n": F.count("*").over(whole)})
              .withColumn("k", F.least("n", F.greatest(F.lit(2), F.floor(bandwidth * F.col("n"))))))
    pairs = neighbour_pairs(points, names)
    fitted = fit_lines(pairs.withColumn("trust", F.lit(1.0)), names)
    for _ in range(robust_iters):
        left = fitted.withColumn("residual", F.abs(F.col("y") - F.col("fitted")))
        left = left.withColumn("scale", F.median("residual").over(whole))
        u = F.try_divide("residual", 6 * F.col("scale"))
        trust = (F.when(F.col("scale") < PERFECT_FIT, F.col("trust"))
                 .when(u < 1, F.pow(1 - F.pow(u, 2), 2)).otherwise(1e-12))
        fitted = fit_lines(pairs.join(left.select(*names, F.col("i").alias("j"), trust.alias("trust")), [*names, "j"]), names)
    return points.join(fitted.select(*names, "i", "fitted"), [*names, "i"]).select(
        *[F.col(n).alias(c) for n, c in zip(names, by)], F.col("shown").alias(x), "fitted")
