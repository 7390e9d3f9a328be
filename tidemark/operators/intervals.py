"""Finding the interval of time that holds a point, for many points and intervals.

Comparing every point with every interval grows with their product. Here both
sides first meet by the hour: an interval is listed under each hour it touches,
a point under its own, and only what shares an hour is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def join_intervals(points: DataFrame, at: str, intervals: DataFrame, begin: str, end: str, cell: int = HOUR) -> DataFrame:
    """Every point with each interval where ``begin <= at < end``; all three in microseconds.

    Points that no interval holds are dropped, and so are empty intervals and
    NULL times. ``cell`` is the width of the cells in which both sides meet.
    """
    cells = F.sequence(F.floor(F.col(begin) / cell), F.floor((F.col(end) - 1) / cell))
    listed = intervals.where(F.col(begin) < F.col(end)).withColumn("_cell", F.explode(cells))
    met = points.withColumn("_cell", F.floor(F.col(at) / cell)).join(listed, "_cell")
    return met.where((F.col(at) >= F.col(begin)) & (F.col(at) < F.col(end))).drop("_cell")
