"""The nearest neighbours of places on the globe, without comparing all pairs.

Places lie on the unit sphere, inside a cube that is halved along each side from level to
level. Along a curve that fills the cube, places that follow each other are mostly close, so
the next few on the curve bound how far away the nearest ones can be. Only the cells within
that bound are searched, and pairs farther apart are dropped as they are made. Working with
points in space, borders, the 180th meridian and the poles need no rules of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.sinks.storage import cut_lineage

EARTH_KM = 6371.0
#: Halvings of the cube; the smallest cells are about 24 metres wide, and a cell's number fits in 62 bits.
LEVELS = 19
PLACE = ("longitude", "latitude")


def degrees(text: str, most: int) -> Column:
    """A plain decimal number of degrees from ``-most`` to ``most``; NULL for any other text."""
    plain = F.when(F.col(text).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.col(text).cast("double"))
    return F.when(F.abs(plain) <= most, plain + 0.0)


def _distance(a: tuple[str | Column, str | Column], b: tuple[str | Column, str | Column]) -> Column:
    """Great-circle distance in kilometres between two (longitude, latitude) in degrees."""
    a, b = (tuple(F.col(x) if isinstance(x, str) else x for x in place) for place in (a, b))
    apart = F.abs(a[0] - b[0])
    half = lambda d: F.pow(F.sin(F.radians(d / 2)), 2)
    share = half(a[1] - b[1]) + F.cos(F.radians(a[1])) * F.cos(F.radians(b[1])) * half(F.least(apart, 360 - apart))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _cell(level: str, x: str, y: str, z: str) -> str:
    return f"shiftleft(shiftleft(shiftleft({level}, {LEVELS}) + {x}, {LEVELS}) + {y}, {LEVELS}) + {z}"


def _axes() -> dict[str, Column]:
    """The point of a place in space, from -1 to 1 along each axis."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return {"ax": F.cos(lat) * F.cos(lon), "ay": F.cos(lat) * F.sin(lon), "az": F.sin(lat)}


def _number(x: Column, level: Column) -> Column:
    """The number of the cell at ``level`` that ``x`` lies in, along one axis."""
    cells = F.pow(F.lit(2.0), level)
    return F.greatest(F.lit(0), F.least(F.floor((x + 1) / 2 * cells), cells - 1)).cast("long")


def _along_curve(places: DataFrame) -> DataFrame:
    """Add ``along``, the position on the curve: the bits of the smallest cell's three numbers in turn."""
    places = places.withColumns({name: _number(x, F.lit(LEVELS)) for name, x in _axes().items()})
    bits = [f"shiftleft(shiftright({axis}, {bit}) & 1, {3 * bit + at})" for bit in range(LEVELS) for at, axis in enumerate(("ax", "ay", "az"))]
    return places.withColumn("along", F.expr(" + ".join(bits))).drop("ax", "ay", "az")


def _with_bound(heads: DataFrame, k: int) -> DataFrame:
    """Each place once, with a distance ``within`` which k + 1 of ``heads`` lie, itself included.

    The curve is cut into stretches, one for each task; a stretch of fewer places gives no bound but the globe.
    """
    stretches = _along_curve(heads).repartitionByRange("along").withColumn("stretch", F.spark_partition_id())
    nearby = Window.partitionBy("stretch").orderBy("along", "id").rowsBetween(-k - 1, k + 1)
    listed = stretches.withColumn("nearby", F.collect_list(F.struct(*PLACE)).over(nearby)).where("nth = 1")
    distances = F.array_sort(F.transform("nearby", lambda p: _distance(PLACE, (p[PLACE[0]], p[PLACE[1]]))))
    # A little more, for what rounding may take away.
    bound = F.coalesce(F.try_element_at(distances, F.lit(k + 1)), F.lit(4 * EARTH_KM)) * (1 + 1e-6) + 1e-3
    return listed.select(*PLACE, bound.alias("within"))


def nearest_neighbours(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest others of each row, all of them if there are fewer.

    ``rows`` has a distinct id, and longitude and latitude as text. Rows whose position is
    not two plain decimal numbers within range take no part. Returns id, rank (from 1),
    neighbour_id and distance_km; equal distances rank by neighbour_id.

    Of rows at one place only the k + 1 first ids can be anyone's neighbours, so a place
    that many rows share costs no more than others.
    """
    lon, lat = degrees("longitude", 180), degrees("latitude", 90)
    located = rows.select("id", lon.alias("longitude"), lat.alias("latitude")).where("id is not null and longitude is not null and latitude is not null")
    # One form for each point: the poles have no longitude, and -180 and 180 degrees are the same.
    one_form = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))
    located = cut_lineage(located.withColumn("longitude", one_form))
    in_place = Window.partitionBy(*PLACE).orderBy("id")
    heads = cut_lineage(located.withColumn("nth", F.row_number().over(in_place)).where(F.col("nth") <= k + 1))

    # Cells at least twice as wide as the bound, so that it reaches into two along each axis.
    reach = F.col("within") / EARTH_KM
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(-F.log2(reach)))).cast("long")
    search = cut_lineage(_with_bound(heads, k).withColumn("level", level))
    searched = search
    for name, x in _axes().items():
        searched = searched.withColumn(name, F.explode(F.sequence(_number(x - reach, F.col("level")), _number(x + reach, F.col("level")))))
    cell = F.expr(_cell("level", "ax", "ay", "az")).alias("cell")
    searched = searched.select(*[F.col(c).alias(f"from_{c}") for c in PLACE], "within", cell)
    at_levels = heads.crossJoin(F.broadcast(search.select("level").distinct()))
    at_levels = at_levels.withColumns({name: _number(x, F.col("level")) for name, x in _axes().items()}).select("id", *PLACE, cell)
    origin = tuple(f"from_{c}" for c in PLACE)
    pairs = searched.join(at_levels, "cell").withColumn("distance_km", _distance(origin, PLACE)).where("distance_km <= within")
    pairs = pairs.select(*origin, F.col("id").alias("neighbour_id"), "distance_km")
    by_distance = Window.partitionBy(*origin).orderBy("distance_km", "neighbour_id")
    near = pairs.withColumn("nth", F.row_number().over(by_distance)).where(F.col("nth") <= k + 1)
    near = near.groupBy(*[F.col(f"from_{c}").alias(c) for c in PLACE]).agg(F.array_sort(F.collect_list(F.struct("nth", "neighbour_id", "distance_km"))).alias("near"))

    others = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("id")), 1, k)
    ranked = located.join(near, [*PLACE]).select("id", F.posexplode(others).alias("at", "other"))
    return ranked.select("id", (F.col("at") + 1).alias("rank"), "other.neighbour_id", "other.distance_km")
