"""Group alerts that report one incident: same type, near in place and time, directly or through others.

Places become points in space, so that neither the 180 degree meridian nor a
pole is special, and space and time are cut into cells so small that all
alerts of a cell are linked.  A cell then counts as one node, however many
alerts it holds, and only pairs of neighbouring cells remain to be tested.
They meet in tiles of many cells, so that few cells, those near a tile's
border, are sent to more than one place.

The boxes around their alerts decide most pairs: too far apart, or so near
that any two alerts are linked.  Of the rest, pairs with few alerts are
compared alert by alert; the others are cut into smaller boxes, again and
again, until the boxes decide.  No step pairs up the alerts of a dense place.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import jsondoc as J
from roadwatch.operators.components import components, spanning_links
from roadwatch.operators.skew import split_join
from roadwatch.sources.store_io import written_once

EARTH_RADIUS_M = 6_371_000
#: Pairs of boxes with at most this many pairs of alerts are compared alert by alert.
PAIRS_COMPARED = 1024
_AXES = ("x", "y", "z", "t")
#: Boxes of this level are below a millimetre and a millisecond for any usual radius.
_LAST_LEVEL = 24
_STEP = 2
#: Cells along each side of a tile, in space and time.
_TILE = 8


def placed_alerts(stored: DataFrame) -> DataFrame:
    """Stored alerts with a string ``type``, a whole ``reported_ms`` and a ``loc`` in degrees: one row each."""
    doc = F.col("_v")
    rows = stored.select("alert_key", J.present(J.parse_object(F.col("doc"))).alias("_v")).select(
        "alert_key", J.string_member(doc, "type").alias("type"), J.whole_member(doc, "reported_ms").alias("reported_ms"),
        J.number_member(J.member(doc, "loc"), "x").alias("lon"), J.number_member(J.member(doc, "loc"), "y").alias("lat"))
    return rows.filter("type IS NOT NULL AND reported_ms IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90")


def _points(alerts: DataFrame, side: float, span_ms: int) -> DataFrame:
    """``alerts`` as points, in units of ``side`` metres and ``span_ms``, with the cell of each."""
    lon, lat, scale = F.radians("lon"), F.radians("lat"), F.lit(EARTH_RADIUS_M / side)
    points = alerts.select("alert_key", "type", "reported_ms", (scale * F.cos(lat) * F.cos(lon)).alias("x"),
                           (scale * F.cos(lat) * F.sin(lon)).alias("y"), (scale * F.sin(lat)).alias("z"),
                           (F.col("reported_ms") / F.lit(span_ms)).alias("t"))
    cell = F.struct("type", *[F.floor(a).alias(a) for a in _AXES])
    return points.select("alert_key", "reported_ms", *_AXES, cell.alias("cell"))


def _part(level: int) -> Column:
    """The part of its cell that a point lies in, after halving each side ``level`` times."""
    return F.struct(*[F.floor(F.col(a) * F.lit(float(2 ** level))).alias(a) for a in _AXES])


def _boxes(points: DataFrame, level: int) -> DataFrame:
    """For every part with alerts: the box around them, their number and the smallest key."""
    ends = [(f"{name}_{a}", find(a)) for name, find in (("lo", F.min), ("hi", F.max)) for a in ("x", "y", "z", "reported_ms")]
    return points.groupBy("cell", _part(level).alias("part")).agg(
        F.min("alert_key").alias("first"), F.count(F.lit(1)).alias("n"), *[value.alias(name) for name, value in ends])


def _linked(a: str, b: str, reach: float, span_ms: int) -> Column:
    """Whether the alerts of two boxes are linked: true if all are, false if none is, NULL if the boxes cannot tell."""
    def gap(axis: str) -> Column:
        return F.greatest(F.col(f"{a}.lo_{axis}") - F.col(f"{b}.hi_{axis}"), F.col(f"{b}.lo_{axis}") - F.col(f"{a}.hi_{axis}"))

    def span(axis: str) -> Column:
        return F.greatest(F.col(f"{a}.hi_{axis}") - F.col(f"{b}.lo_{axis}"), F.col(f"{b}.hi_{axis}") - F.col(f"{a}.lo_{axis}"))

    nearest = sum(F.greatest(gap(x), F.lit(0.0)) ** 2 for x in _AXES[:3])
    farthest = sum(span(x) ** 2 for x in _AXES[:3])
    return (F.when((nearest > reach ** 2) | (gap("reported_ms") > span_ms), False)
            .when((farthest <= reach ** 2) & (span("reported_ms") <= span_ms), True))


def _copied_to_tiles(cells: DataFrame, radius: float, reach: float) -> DataFrame:
    """``cells``, once for every tile that can hold cells linked to them and no later than they are.

    Tiles off the surface, a sphere of ``radius``, are left out.
    """
    ends = {a: (F.col(f"lo_{a}") - reach - 0.01, F.col(f"hi_{a}") + reach + 0.01) for a in _AXES[:3]}
    ends["t"] = F.col("cell.t") - 1, F.col("cell.t")
    for axis, (low, high) in ends.items():
        cells = cells.select("*", F.explode(F.sequence(F.floor(low / _TILE), F.floor(high / _TILE))).alias(f"tile_{axis}"))
    corner = [F.col(f"tile_{a}") * float(_TILE) for a in _AXES[:3]]
    near = sum(F.greatest(c, -c - _TILE, F.lit(0.0)) ** 2 for c in corner)
    far = sum(F.greatest(c + _TILE, -c) ** 2 for c in corner)
    return cells.filter((near <= (radius + 0.01) ** 2) & (far >= (radius - 0.01) ** 2))


def _near_pairs(cells: DataFrame, radius: float, reach: float) -> DataFrame:
    """Pairs of cells that can hold links, each pair once: their boxes ``a`` and ``b``, named ``node`` and ``root``.

    Cells meet in tiles, each in its own and in those it is copied to.  However many
    alerts there are, a tile has a limited number of cells.
    """
    boxes = cells.drop("part")  # that of a whole cell repeats its place
    tile = [f"tile_{a}" for a in _AXES]
    own = boxes.select("*", *[F.floor(F.col(f"cell.{a}") / _TILE).alias(f"tile_{a}") for a in _AXES])
    sides = [rows.select(F.col("cell.type").alias("type"), *tile, F.struct(*boxes.columns).alias(side))
             for side, rows in (("a", own), ("b", _copied_to_tiles(boxes, radius, reach)))]
    first = F.col("a.first") < F.col("b.first")
    earlier = (F.col("a.cell.t") < F.col("b.cell.t")) | ((F.col("a.cell.t") == F.col("b.cell.t")) & first)
    pairs = sides[0].join(sides[1], ["type", *tile]).filter(earlier)
    return pairs.select(F.col("a.first").alias("node"), F.col("b.first").alias("root"), *[
        F.col(side).withField("part", F.struct(*[F.col(f"{side}.cell.{a}").alias(a) for a in _AXES])).alias(side) for side in "ab"])


def _compared(pairs: DataFrame, points: DataFrame, level: int, reach: float, span_ms: int) -> DataFrame:
    """Those of ``pairs`` in which an alert of the one box is linked to an alert of the other."""
    placed = points.select("cell", _part(level).alias("part"), F.struct("x", "y", "z", "reported_ms").alias("at"))
    sides = [placed.select(F.col("cell").alias(f"{s}_cell"), F.col("part").alias(f"{s}_part"), F.col("at").alias(f"{s}_at"))
             for s in "ab"]
    rows = pairs.select("node", "root", *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in ("cell", "part")])
    rows = rows.join(sides[0], ["a_cell", "a_part"]).join(sides[1], ["b_cell", "b_part"])
    distance = sum((F.col(f"a_at.{x}") - F.col(f"b_at.{x}")) ** 2 for x in _AXES[:3])
    late = F.abs(F.col("a_at.reported_ms") - F.col("b_at.reported_ms"))
    return rows.filter((distance <= reach ** 2) & (late <= span_ms)).select("node", "root").distinct()


def _smaller_boxes(pairs: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """``pairs`` of boxes as pairs of the boxes of ``level`` within them."""
    cells = pairs.select(F.explode(F.array("a.cell", "b.cell")).alias("cell")).distinct()
    boxes = written_once(_boxes(points.join(cells, "cell", "left_semi"), level), "incident_boxes")
    whole = F.struct(*[F.shiftright(F.col(f"part.{a}"), _STEP).alias(a) for a in _AXES])
    box = F.struct(*boxes.columns)
    for side in "ab":
        inner = boxes.select(F.col("cell").alias("_cell"), whole.alias("_part"), box.alias("_box"))
        pairs = (pairs.join(inner, (F.col(f"{side}.cell") == F.col("_cell")) & (F.col(f"{side}.part") == F.col("_part")))
                 .withColumn(side, F.col("_box")).drop("_cell", "_part", "_box"))
    return pairs


def _cell_links(cells: DataFrame, points: DataFrame, radius: float, reach: float, span_ms: int) -> DataFrame:
    """Links between cells, each named by its smallest alert key."""
    pairs = _near_pairs(cells, radius, reach)
    links, level = [], 0
    while True:
        judged = pairs.withColumn("linked", _linked("a", "b", reach, span_ms)).filter("linked IS NULL OR linked")
        judged = written_once(judged, "incident_pairs")
        few = F.col("a.n").cast("double") * F.col("b.n") <= PAIRS_COMPARED
        sure, unsure = judged.filter("linked").select("node", "root").distinct(), judged.filter("linked IS NULL")
        links += [sure, _compared(unsure.filter(few), points, level, reach, span_ms)]
        many = unsure.filter(~few).join(sure, ["node", "root"], "left_anti")
        if many.isEmpty():
            break
        if level == _LAST_LEVEL:  # boxes this small are a point each; the limit itself may go either way
            links.append(many.select("node", "root"))
            break
        level += _STEP
        pairs = _smaller_boxes(many, points, level)
    return reduce(DataFrame.unionByName, links)


def incident_groups(alerts: DataFrame, radius_m: float = 1000, minutes: float = 30) -> DataFrame:
    """The incident of every alert: ``alert_key``, ``incident`` and ``alerts``.

    ``alerts`` has ``alert_key`` (unique), ``type``, ``reported_ms``, ``lon`` and
    ``lat`` in degrees, none NULL (see :func:`placed_alerts`).  Alerts of equal type
    are linked if they lie at most ``minutes`` and ``radius_m`` metres (along the
    surface of a sphere) apart; an incident is all that links join.  It is
    named by its smallest key and ``alerts`` is its size.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    side, span_ms = max(chord, 0.001) / math.sqrt(3), max(round(minutes * 60_000), 1)
    points = written_once(_points(alerts, side, span_ms), "incident_points")
    cells = written_once(_boxes(points, 0), "incident_cells")
    links = _cell_links(cells, points, EARTH_RADIUS_M / side, chord / side, round(minutes * 60_000))
    roots = components(spanning_links(links)).withColumnRenamed("node", "first")
    named = cells.join(roots, "first", "left").select("cell", "n", F.coalesce("root", "first").alias("incident"))
    sizes = named.groupBy("incident").agg(F.sum("n").alias("alerts"))
    named = written_once(named.join(sizes, "incident"), "incident_names")
    return split_join(points.select("alert_key", "cell"), named.select("cell", "incident", "alerts"), "cell", "inner",
                      count_col="n", counts=named).select("alert_key", "incident", "alerts")
