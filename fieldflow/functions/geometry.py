"""Planar geometry of the pitch: distances, penalty areas and goals.

Areas come from a small register (the ``pitch_areas`` table): an open rectangle per
area and the side of its goal. ``goal_side`` ``high`` puts the goal at ``y >= y_high``,
``low`` at ``y <= y_low``; the goal spans the same open ``x`` range as the area.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.operators.small import collect_small


@dataclass(frozen=True)
class Area:
    name: str
    x_low: int
    x_high: int
    y_low: int
    y_high: int
    goal_side: str


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in the x-y plane (height is ignored), as a double."""
    dx = x2.cast("double") - x1.cast("double")
    dy = y2.cast("double") - y1.cast("double")
    return F.sqrt(dx * dx + dy * dy)


def in_area(area: Area, x: Column | None = None, y: Column | None = None) -> Column:
    """True when the point lies strictly inside the area's rectangle."""
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    return ((x > F.lit(area.x_low)) & (x < F.lit(area.x_high))
            & (y > F.lit(area.y_low)) & (y < F.lit(area.y_high)))


def in_goal(area: Area, x: Column | None = None, y: Column | None = None) -> Column:
    """True when the point lies on or behind the area's goal line, within its width."""
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    within_width = (x > F.lit(area.x_low)) & (x < F.lit(area.x_high))
    if area.goal_side == "high":
        return within_width & (y >= F.lit(area.y_high))
    if area.goal_side == "low":
        return within_width & (y <= F.lit(area.y_low))
    raise ValueError(f"unknown goal side {area.goal_side!r} for area {area.name}")


def load_areas(pitch_areas: DataFrame, max_rows: int = 64) -> list[Area]:
    """Read the area register (a handful of rows) into driver-side constants."""
    rows = collect_small(pitch_areas.select("area", "x_low", "x_high", "y_low", "y_high",
                                            "goal_side"), max_rows, "pitch areas")
    return sorted((Area(r["area"], r["x_low"], r["x_high"], r["y_low"], r["y_high"],
                        r["goal_side"]) for r in rows), key=lambda a: a.name)


def region(areas: list[Area], x: Column | None = None, y: Column | None = None) -> Column:
    """The area (``A``), goal (``goal_A``) or ``none`` a point lies in."""
    expr = None
    for area in areas:
        for cond, label in ((in_area(area, x, y), area.name),
                            (in_goal(area, x, y), f"goal_{area.name}")):
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit("none") if expr is None else expr.otherwise(F.lit("none"))
