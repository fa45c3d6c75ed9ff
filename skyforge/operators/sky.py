"""Nearest neighbours on the sphere.

Positions become points of the unit sphere inside a cube, which is halved along each axis again and
again.  Most positions have an object close by: they are compared with the objects of the few cells
around them, at a level where cells usually hold a handful.

The others, in empty or very crowded parts of the sky, start with the whole sky and go down one level
at a time.  At each level they keep only the cells that may still hold the nearest object: those whose
closest corner or face is no farther than an object already known.  So a few cells per position
remain, at the poles and across ra 0/360 alike, and no two tables are compared pair by pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyforge.operators.ordering import materialize

#: Objects that an occupied cell should hold on average when positions are compared with the cells around them.
USUAL = 8
#: Objects in one cell from which the positions near it go down level by level instead.
CROWD = 2000
#: Halvings from one level of cells to the next.
HALVINGS = 3
#: Once no cell that is left holds more objects than this, all of them are compared.
FEW = 32
#: Coordinates are whole multiples of this, about 2e-10 arcseconds, so that the finest cells hold one object.
GRAIN = 2.0 ** -50
DEEPEST = 51
#: Slack for the rounding of distances, in units of the sphere's radius.
SLACK = 1e-14
AXES = ("x", "y", "z")


def valid_position(ra: str = "ra", dec: str = "dec") -> Column:
    """True for right ascensions from 0 to 360 and declinations from -90 to 90 degrees."""
    return F.coalesce(F.col(ra).between(0, 360) & F.col(dec).between(-90, 90), F.lit(False))


def _on_sphere(rows: DataFrame) -> DataFrame:
    ra, dec = F.radians(F.col("ra") % 360), F.radians("dec")
    point = {"x": F.cos(dec) * F.cos(ra), "y": F.cos(dec) * F.sin(ra), "z": F.sin(dec)}
    return rows.select("*", *[(F.rint(value / GRAIN) * GRAIN).alias(axis) for axis, value in point.items()])


def separation_arcsec(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle angle between two positions in degrees, accurate for tiny and for large angles."""
    half = lambda a, b: F.sin(F.radians(a - b) / 2)
    h = half(dec1, dec2) ** 2 + F.cos(F.radians(dec1)) * F.cos(F.radians(dec2)) * half(ra1 % 360, ra2 % 360) ** 2
    return F.degrees(2 * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))) * 3600


def _placed(points: DataFrame, level: int) -> DataFrame:
    """Objects with the place of their cell of ``level`` along each axis."""
    steps = 2.0 ** (level - 1)
    place = [F.least(F.floor((F.col(a) + 1) * steps), F.lit(2 ** level - 1)).cast("bigint").alias(f"i{a}") for a in AXES]
    return points.select(*place, F.struct("id", "ra", "dec", *AXES).alias("object"))


def _cells(points: DataFrame, level: int) -> DataFrame:
    """Cells of ``level`` that hold objects: their place, the enclosing cell, the number of objects and one of them."""
    held = _placed(points, level).groupBy(*[f"i{a}" for a in AXES]).agg(
        F.count(F.lit(1)).alias("held"), F.min("object").alias("object"))
    return held.select("*", *[F.shiftright(f"i{a}", HALVINGS).alias(f"p{a}") for a in AXES])


def _usual_level(objects: DataFrame) -> int:
    """The level at which occupied cells hold about ``USUAL`` objects; each halving quarters them on a surface."""
    level = 6
    cells = objects.groupBy(*[F.floor((F.col(a) + 1) * 2.0 ** (level - 1)) for a in AXES]).count()
    held = cells.agg(F.avg("count")).first()[0] or 1
    return min(max(level + round(log(held / USUAL, 4)), 3), 20)


def _best(ra: Column, dec: Column, known_id: Column) -> Column:
    """Aggregate: the smallest angle from (q_ra, q_dec), equal ones by the smallest id."""
    angle = separation_arcsec(F.col("q_ra"), F.col("q_dec"), ra, dec)
    return F.min(F.struct(F.round(angle, 9).alias("rounded"), known_id.alias("id"), angle.alias("angle"))).alias("best")


def _close_by(queries: DataFrame, objects: DataFrame, level: int, crowd: int) -> DataFrame:
    """q_ra, q_dec and ``best`` of the queries that have an object within half a cell of ``level``.

    A query that close to a cell of more than ``crowd`` objects is left out.
    """
    size = 2.0 ** (1 - level)
    reach = size / 2
    cell = lambda places: sum(F.shiftleft((place + 1).cast("bigint"), 21 * n) for n, place in enumerate(places))
    first = {a: F.floor((F.col(f"q_{a}") + 1 - reach) / size) for a in AXES}  # reach ends in this cell or the next

    def around(steps: tuple) -> Column:
        places = [first[a] + step for a, step in zip(AXES, steps)]
        gaps = [F.greatest(place * size - 1 - F.col(f"q_{a}"), F.col(f"q_{a}") - ((place + 1) * size - 1), F.lit(0.0))
                for a, place in zip(AXES, places)]
        return F.when(sum(gap * gap for gap in gaps) <= (reach + SLACK) ** 2, cell(places))

    asked = queries.select("*", F.explode(F.array_compact(F.array(*map(around, product((0, 1), repeat=3))))).alias("cell"))
    placed = objects.select("*", cell([F.floor((F.col(a) + 1) / size) for a in AXES]).alias("cell"))
    placed = placed.withColumn("nth", F.row_number().over(Window.partitionBy("cell").orderBy("id"))).filter(
        F.col("nth") <= crowd + 1)
    away = F.sqrt(sum((F.col(f"q_{a}") - F.col(a)) ** 2 for a in AXES))
    crowded = F.col("nth") > crowd
    pairs = asked.join(placed.hint("merge"), "cell").withColumn("away", away).filter((F.col("away") <= reach) | crowded)
    found = pairs.groupBy("q_ra", "q_dec").agg(
        _best(F.col("ra"), F.col("dec"), F.col("id")), F.min("away").alias("away"), F.max(crowded).alias("crowded"))
    return found.filter(~F.col("crowded") & (F.col("away") <= reach - 2 * SLACK)).select("q_ra", "q_dec", "best")


def nearest(places: DataFrame, known: DataFrame, known_id: str, crowd: int = CROWD) -> DataFrame:
    """For each position of ``places`` (ra, dec), the nearest of ``known`` (ra, dec, ``known_id``).

    Rows: ra, dec, ``match_<known_id>``, separation_arcsec, one per distinct valid position; equal angles go to the
    smallest id.  Invalid positions on either side take no part; with no valid known one there are no rows.
    """
    objects = _on_sphere(known.filter(valid_position()).select("ra", "dec", F.col(known_id).alias("id")))
    objects = materialize(objects.groupBy(*AXES).agg(F.min(F.struct("id", "ra", "dec")).alias("o")).select(*AXES, "o.*"))
    queries = _on_sphere(places.filter(valid_position()).select("ra", "dec").distinct())
    asked = [F.col(c).alias(f"q_{c}") for c in ("ra", "dec", *AXES)]
    q = [f"q_{c}" for c in ("ra", "dec", *AXES)]
    rest, level, ranked = queries.select(*asked), _usual_level(objects), []
    for coarser in (0, 2):
        near = _close_by(rest, objects, max(level - coarser, 1), crowd)
        tried = materialize(rest.join(near, ["q_ra", "q_dec"], "left"))
        ranked.append(tried.filter("best is not null").select("q_ra", "q_dec", "best"))
        rest = tried.filter("best is null").select(*q)
        if rest.isEmpty():
            break
    else:
        ranked.append(_searched_from_above(rest, objects))
    return reduce(DataFrame.unionByName, ranked).select(
        F.col("q_ra").alias("ra"), F.col("q_dec").alias("dec"), F.col("best.id").alias(f"match_{known_id}"),
        F.col("best.angle").alias("separation_arcsec"))


def _searched_from_above(queries: DataFrame, objects: DataFrame) -> DataFrame:
    """q_ra, q_dec and ``best`` of all queries, however far their nearest object is or how crowded its surroundings."""
    q = queries.columns
    left = queries.select(*q, *[F.lit(0).cast("bigint").alias(f"i{a}") for a in AXES])
    settled = None
    for level in range(HALVINGS, DEEPEST + 1, HALVINGS):
        cells = _cells(objects, level)
        if level == HALVINGS:
            cells = F.broadcast(cells)  # 512 cells at most
        below = left.select(*q, *[F.col(f"i{a}").alias(f"p{a}") for a in AXES]).join(cells, [f"p{a}" for a in AXES])
        size = 2.0 ** (1 - level)
        gap = lambda a: F.greatest(F.col(f"i{a}") * size - 1 - F.col(f"q_{a}"),
                                   F.col(f"q_{a}") - ((F.col(f"i{a}") + 1) * size - 1), F.lit(0.0))
        away = F.sqrt(sum((F.col(f"q_{a}") - F.col(f"object.{a}")) ** 2 for a in AXES))
        found = below.select(*q, *[f"i{a}" for a in AXES], "held", "object", away.alias("away"),
                             F.when(F.col("held") == 1, away).otherwise(F.sqrt(sum(gap(a) ** 2 for a in AXES))).alias("least"))
        if settled is not None:
            found = found.unionByName(settled)
        closest = F.min("away").over(Window.partitionBy("q_ra", "q_dec"))
        found = materialize(found.withColumn("closest", closest).filter(
            F.col("least") <= F.col("closest") + SLACK).drop("closest"))
        left, settled = found.filter("held > 1"), found.filter("held = 1")
        most = left.agg(F.max("held")).first()[0]
        if most is None:
            break
        if most <= FEW:
            settled = settled.unionByName(left.drop("held", "object").join(_placed(objects, level), [f"i{a}" for a in AXES]).withColumn(
                "held", F.lit(1).cast("bigint")))
            break
    return settled.groupBy("q_ra", "q_dec").agg(_best(F.col("object.ra"), F.col("object.dec"), F.col("object.id")))
