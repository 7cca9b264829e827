"""Nearest plotted point to each of many pointer positions, within a radius.

Distances are Euclidean after scaling each axis to screen units.  Space is cut
into square cells of side ``radius``; a point within the radius of a probe
lies in the probe's cell or one of its eight neighbours, so each probe is
copied to those nine cells and joined to the points on the cell key.  Probe
grids are small, so the planner broadcasts them and the points aren't shuffled;
a probe table over the broadcast threshold is shuffled instead.  The per-probe
minimum uses partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cell(v: F.Column, scale: float, radius: float) -> F.Column:
    return F.floor(v * F.lit(scale) / F.lit(radius)).cast("long")


def nearest_point(probes: DataFrame, points: DataFrame, probe_keys: Sequence[str],
                  probe_x: str, probe_y: str, x: str, y: str,
                  scale: tuple[float, float] = (1.0, 1.0), radius: float = 30.0,
                  id_col: str = "id", keep: Sequence[str] = (),
                  digits: int | None = None) -> DataFrame:
    """For each probe, the closest point strictly inside ``radius``; ties to the smaller id.

    Columns: probe_keys..., id_col, the point's ``keep`` columns, distance.  Probes without
    such a point give no row.  Distances are compared after rounding to ``digits``, if given.
    """
    sx, sy = scale
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in NEIGHBOUR_OFFSETS])
    cells = (probes.select(*probe_keys, F.col(probe_x).cast("double").alias("_px"),
                           F.col(probe_y).cast("double").alias("_py"))
             .select("*", F.inline(offsets))
             .select(*probe_keys, "_px", "_py",
                     (_cell(F.col("_px"), sx, radius) + F.col("dx")).alias("_cx"),
                     (_cell(F.col("_py"), sy, radius) + F.col("dy")).alias("_cy")))
    pts = (points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
           .select(F.col(id_col).alias("_id"), F.col(x).cast("double").alias("_x"),
                   F.col(y).cast("double").alias("_y"), F.struct(*keep).alias("_keep"))
           .select("*", _cell(F.col("_x"), sx, radius).alias("_cx"),
                   _cell(F.col("_y"), sy, radius).alias("_cy")))
    dist = F.sqrt((F.lit(sx) * (F.col("_x") - F.col("_px"))) ** 2
                  + (F.lit(sy) * (F.col("_y") - F.col("_py"))) ** 2)
    compared = F.col("distance") if digits is None else F.round("distance", digits)
    near = (pts.join(cells, ["_cx", "_cy"])
            .select(*probe_keys, "_id", "_keep", dist.alias("distance"))
            .select("*", compared.alias("_compared"))
            .where(F.col("_compared") < radius))
    best = near.groupBy(*probe_keys).agg(
        F.min(F.struct("_compared", "_id", "distance", "_keep")).alias("_best"))
    return best.select(*probe_keys, F.col("_best._id").alias(id_col),
                       *[F.col(f"_best._keep.{c}").alias(c) for c in keep],
                       F.col("_best.distance").alias("distance"))


def probe_grid(spark, x_values: range, y_values: Sequence[int], x_name: str,
               y_name: str) -> DataFrame:
    """All (x, y) pointer positions of a grid, as integer columns."""
    ys = F.array(*[F.lit(int(v)) for v in y_values])
    return (spark.range(x_values.start, x_values.stop, x_values.step)
            .select(F.col("id").cast("int").alias(x_name), F.explode(ys).alias(y_name)))
