"""A map of where the fleet is that shows no small group of vehicles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.tracks import is_possible

#: Sides of cells in thousandths of a degree, each ten times the one before.
CELL_SIZES = (1, 10, 100, 1000)
FEWEST_VEHICLES = 5


def shareable_density_map(updates: DataFrame, fewest: int = FEWEST_VEHICLES) -> DataFrame:
    """Cells with at least ``fewest`` vehicles: ``cell_size, south, west, n_vehicles, n_updates``.

    Positions start in the smallest cells. A cell with too few vehicles passes its positions on to the
    larger cell around it; what is left in the largest cells is not shown. From the first step on there
    is one row per cell and vehicle, however often the vehicle reported, and each later step only has
    cells with few vehicles.
    """
    valid = updates.where(is_possible(F.col("latitude"), F.col("longitude")))
    once = valid.select("vehicle_id", "location_time", "latitude", "longitude").distinct()
    cell = [F.floor(F.col(n) * 1000).cast("long").alias(a) for n, a in (("latitude", "south"), ("longitude", "west"))]
    left = once.groupBy(*cell, "vehicle_id").agg(F.count("*").alias("n"))
    shown = []
    for size in CELL_SIZES:
        if size > 1:
            outer = [F.floor(F.col(n) / 10).cast("long").alias(n) for n in ("south", "west")]
            left = left.groupBy(*outer, "vehicle_id").agg(F.sum("n").alias("n"))
        left = left.checkpoint()
        cells = left.groupBy("south", "west").agg(F.count("*").alias("n_vehicles"), F.sum("n").alias("n_updates"))
        shown.append(cells.where(F.col("n_vehicles") >= fewest).withColumn("size", F.lit(size)))
        left = left.join(cells.where(F.col("n_vehicles") < fewest), ["south", "west"], "left_semi")
    degrees = "decimal(7,3)"
    side = F.col("size").cast("decimal(7,0)") / 1000
    return reduce(DataFrame.unionByName, shown).select(
        side.cast(degrees).alias("cell_size"),
        *((F.col(n) * F.col("size") / 1000).cast(degrees).alias(n) for n in ("south", "west")),
        "n_vehicles",
        "n_updates",
    )


# DuckDB SQL for the map, one step after the other.
SHAREABLE_DENSITY_MAP_SQL = """
WITH p0 AS (
  SELECT DISTINCT vehicle_id AS v, location_time, latitude AS a, longitude AS o FROM vehicle_update
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)),
c0 AS (SELECT *, count(DISTINCT v) OVER (PARTITION BY floor(a * 1000), floor(o * 1000)) AS n FROM p0),
c1 AS (SELECT * EXCLUDE n, count(DISTINCT v) OVER (PARTITION BY floor(a * 100), floor(o * 100)) AS n FROM c0 WHERE n < 5),
c2 AS (SELECT * EXCLUDE n, count(DISTINCT v) OVER (PARTITION BY floor(a * 10), floor(o * 10)) AS n FROM c1 WHERE n < 5),
c3 AS (SELECT * EXCLUDE n, count(DISTINCT v) OVER (PARTITION BY floor(a), floor(o)) AS n FROM c2 WHERE n < 5),
taken AS (SELECT 1000 AS k, v, a, o FROM c0 WHERE n >= 5 UNION ALL SELECT 100, v, a, o FROM c1 WHERE n >= 5
  UNION ALL SELECT 10, v, a, o FROM c2 WHERE n >= 5 UNION ALL SELECT 1, v, a, o FROM c3 WHERE n >= 5)
SELECT 1 / k AS cell_size, floor(a * k) / k AS south, floor(o * k) / k AS west, count(DISTINCT v) AS n_vehicles,
       count(*) AS n_updates
FROM taken GROUP BY ALL
"""
