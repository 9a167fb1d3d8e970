"""Distances between geocoded bookstores without comparing every pair.

Stores are bucketed into latitude/longitude grid cells. To count neighbours within a radius, each
store is sent to the cells that its circle may touch, and compared there only. The nearest store is found level by level on grids
of doubling cell size, each store stopping at the first level whose 3x3 block of cells is
guaranteed to contain its nearest neighbour; stores sharing exact coordinates are resolved by an
aggregate first (their nearest is at distance 0).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import haversine_km

KM_PER_DEG = 2 * math.pi * 6371.0 / 360.0
# A nearest store this close to the edge of the searched cells is looked for on a wider grid again.
MARGIN_KM = 0.01


def geocoded_points(stores: DataFrame) -> DataFrame:
    """(id, lat, lon, name) of stores whose latitude and longitude are both non-zero."""
    return (stores.where((F.col("latitude") != 0) & (F.col("longitude") != 0))
            .select("id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
                    F.col("nom_librairie").alias("name")))


def _on_both_sides(points: DataFrame, reach) -> DataFrame:
    """The points, and a copy on the other side of the 180th meridian of those within ``reach`` degrees of it."""
    shifted = F.col("lon") - F.signum("lon") * 360
    return points.unionByName(points.where(180 - F.abs("lon") <= reach).withColumn("lon", shifted))


def _cell(col: str, step: float):
    return F.floor(F.col(col) / F.lit(step)).cast("long")


def _band_width(band, step: float):
    """Width in degrees of longitude of the cells of a latitude band, about as many km as ``step`` degrees of latitude."""
    edge = F.greatest(F.abs(band * step), F.abs((band + 1) * step))
    return F.least(F.lit(360.0), F.lit(step) / F.greatest(F.cos(F.radians(F.least(edge, F.lit(90.0)))), F.lit(1e-6)))


def _reached_cells(points: DataFrame, radius_km: float, step: float) -> DataFrame:
    """The points, once for every cell (cx, cy) that their circle may touch, also across the 180th meridian."""
    reach = radius_km / KM_PER_DEG * 1.0001
    wide = F.when(F.abs("lat") + reach >= 90, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians("lat"))))))
    width, other_side = _band_width(F.col("cx"), step), F.col("lon") - F.signum("lon") * 360

    def across(lon):
        return F.sequence(F.floor((lon - F.col("_wide")) / width), F.floor((lon + F.col("_wide")) / width))

    cells = F.when(180 - F.abs("lon") <= F.col("_wide"), F.array_union(across(F.col("lon")), across(other_side))).otherwise(
        across(F.col("lon")))
    return (points.withColumn("_wide", wide)
            .withColumn("cx", F.explode(F.sequence(F.floor((F.col("lat") - reach) / step), F.floor((F.col("lat") + reach) / step))))
            .withColumn("cy", F.explode(cells)).drop("_wide"))


def stores_within_radius(stores: DataFrame, radius_km: float = 10.0, cells_per_radius: int = 4) -> DataFrame:
    """Per geocoded store: other geocoded store rows within ``radius_km`` and their distinct names.

    Stores at one point have the same circle, so circles are looked at once per point. All that
    concerns a point is summed up in the task of its cell; pairs of stores are never moved.
    """
    pts = geocoded_points(stores).checkpoint()
    circles = _circles(pts, radius_km, radius_km / cells_per_radius / KM_PER_DEG).checkpoint()
    # A name that only one row in the circle has does not count for that row itself.
    single = circles.select("lat", "lon", F.explode("single").alias("name"), F.lit(1).alias("own"))
    return (pts.join(circles.select("lat", "lon", "rows", "names").hint("merge"), ["lat", "lon"])
            .join(single.hint("merge"), ["lat", "lon", "name"], "left")
            .select("id", (F.col("rows") - 1).alias("neighbours"),
                    (F.col("names") - F.coalesce("own", F.lit(0))).cast("bigint").alias("distinct_names")))


def _circles(pts: DataFrame, radius_km: float, step: float) -> DataFrame:
    """Per point: rows and names in its circle, and those of its own names that only one row there has."""
    centres = pts.select("lat", "lon").distinct().withColumn("cx", _cell("lat", step)).withColumn(
        "cy", F.floor(F.col("lon") / _band_width(F.col("cx"), step)))
    others = _reached_cells(pts.groupBy("lat", "lon", "name").agg(F.count(F.lit(1)).alias("n")), radius_km, step).select(
        "cx", "cy", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "name", "n")
    # Sizes are estimated without the copies made for each cell, so a join by broadcast would be chosen wrongly.
    near = centres.join(others.hint("merge"), ["cx", "cy"]).where(
        haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= radius_km)
    here = (F.col("lat") == F.col("_lat")) & (F.col("lon") == F.col("_lon"))
    named = near.groupBy("cx", "cy", "lat", "lon", "name").agg(F.sum("n").alias("n"), F.max(here).alias("here"))
    return named.groupBy("cx", "cy", "lat", "lon").agg(
        F.sum("n").alias("rows"), F.count("name").alias("names"),
        F.collect_list(F.when(F.col("here") & (F.col("n") == 1), F.col("name"))).alias("single"))


def nearest_partner_store(stores: DataFrame, first_cell_km: float | None = None) -> DataFrame:
    """Per geocoded store with another one: the nearest other store (ties by smaller id) and the
    great-circle distance to it.

    The first grid's cell size is half the typical spacing of the stores (bounding-box area per
    store), so most stores are resolved within a few levels at any density.
    """
    pts = geocoded_points(stores).select("id", "lat", "lon").checkpoint()
    # Stores at the same point: nearest is the smallest other id there, at distance 0.
    groups = pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("id").alias("_first"))
    ranked = pts.join(groups.where(F.col("_n") >= 2), ["lat", "lon"])
    second = (ranked.where(F.col("id") != F.col("_first")).groupBy("lat", "lon")
              .agg(F.min("id").alias("_second")))
    shared = (ranked.join(second, ["lat", "lon"])
              .select("id", F.when(F.col("id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
                      .alias("nearest_id"), F.lit(0.0).alias("distance_km")))
    pending = pts.join(shared.select("id"), "id", "left_anti").checkpoint()
    found = [shared]
    total = pts.count()
    if total < 2:
        return shared
    if first_cell_km is None:
        box = pts.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), F.count(F.lit(1))).first()
        mid = math.radians((box[0] + box[1]) / 2)
        area = max((box[1] - box[0]) * KM_PER_DEG, 1.0) * max((box[3] - box[2]) * KM_PER_DEG * math.cos(mid), 1.0)
        first_cell_km = max(0.05, math.sqrt(area / max(box[4], 1)) / 2)
    level = 0
    while not pending.isEmpty():
        size_km = first_cell_km * (2 ** level)
        step = size_km / KM_PER_DEG
        # Once a cell spans 360 degrees, a 3x3 block holds every store and the answer is exact.
        covers_all = step >= 360.0
        level += 1
        others = _on_both_sides(pts, 2 * step).select(F.col("id").alias("_oid"), F.col("lat").alias("_olat"), F.col("lon").alias("_olon"),
                            _cell("lat", step).alias("cx"), _cell("lon", step).alias("cy"))
        block = (pending.select("id", "lat", "lon", _cell("lat", step).alias("scx"), _cell("lon", step).alias("scy"))
                 .withColumn("dx", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
                 .withColumn("dy", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
                 .select("id", "lat", "lon", "scx", "scy", (F.col("scx") + F.col("dx")).alias("cx"),
                         (F.col("scy") + F.col("dy")).alias("cy")))
        cand = (block.join(others, ["cx", "cy"]).where(F.col("_oid") != F.col("id"))
                .withColumn("d", haversine_km(F.col("lat"), F.col("lon"), F.col("_olat"), F.col("_olon"))))
        best = cand.groupBy("id", "lat", "lon", "scx", "scy").agg(
            F.min(F.struct("d", "_oid")).alias("_b"))
        # Every store outside the 3x3 block is at least this far away.
        south, north = (F.col("scx") - 1) * step, (F.col("scx") + 2) * step
        west, east = (F.col("scy") - 1) * step, (F.col("scy") + 2) * step
        cos_edge = F.cos(F.radians(F.greatest(F.abs(south), F.abs(north))))
        guard = F.least((F.col("lat") - south) * KM_PER_DEG, (north - F.col("lat")) * KM_PER_DEG,
                        (F.col("lon") - west) * KM_PER_DEG * cos_edge, (east - F.col("lon")) * KM_PER_DEG * cos_edge)
        resolved = F.lit(True) if covers_all else (F.col("_b.d") < guard - MARGIN_KM)
        done = best.where(resolved).select(
            "id", F.col("_b._oid").alias("nearest_id"), F.col("_b.d").alias("distance_km")).checkpoint()
        found.append(done)
        pending = pending.join(done.select("id"), "id", "left_anti").checkpoint()
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
