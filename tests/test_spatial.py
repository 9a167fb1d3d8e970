"""Grid-based spatial queries against a brute-force comparison of every pair."""

import math

from quire.operators import spatial
from quire.plans import jobs


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = (math.sin(math.radians(c - a) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, x))))


def test_spatial_queries_equal_brute_force(spark, medium):
    stores = jobs.load_partner_bookstores(spark, medium)
    pts = [(r.id, float(r.latitude), float(r.longitude), r.nom_librairie) for r in stores.collect()
           if r.latitude != 0 and r.longitude != 0]
    nearest = {r.id: (r.nearest_id, r.distance_km) for r in spatial.nearest_partner_store(stores).collect()}
    radius = {r.id: (r.neighbours, r.distinct_names) for r in spatial.stores_within_radius(stores, 10.0).collect()}
    assert len(nearest) == len(pts) and len(radius) == len(pts)
    for i, la, lo, _ in pts:
        d, j = min((_hav(la, lo, la2, lo2), j) for j, la2, lo2, _ in pts if j != i)
        assert nearest[i][0] == j and abs(nearest[i][1] - d) < 1e-9
        near = [n for j2, la2, lo2, n in pts if j2 != i and _hav(la, lo, la2, lo2) <= 10.0]
        assert radius[i] == (len(near), len({n for n in near if n is not None}))


def test_neighbours_across_the_180th_meridian(spark):
    """Made-up stores: two about 2 km apart on both sides of the meridian, one 52 km away."""
    stores = spark.createDataFrame([(1, -17.0, 179.99, "a"), (2, -17.0, -179.99, "b"), (3, -17.0, 179.5, "c")],
                                   "id long, latitude double, longitude double, nom_librairie string")
    near = {r.id: r for r in spatial.nearest_partner_store(stores).collect()}
    assert (near[1].nearest_id, near[2].nearest_id, near[3].nearest_id) == (2, 1, 1) and near[1].distance_km < 3
    around = {r.id: (r.neighbours, r.distinct_names) for r in spatial.stores_within_radius(stores).collect()}
    assert around == {1: (1, 1), 2: (1, 1), 3: (0, 0)}


def test_no_copies_of_stores_are_broadcast(spark):
    """Made-up stores: their copies for all cells around are many more than a size estimate tells."""
    stores = spark.createDataFrame([(i, 48.0 + i / 1000, 2.0, f"s{i % 7}") for i in range(50)],
                                   "id long, latitude double, longitude double, nom_librairie string")
    circles = spatial._circles(spatial.geocoded_points(stores), 10.0, 0.02)
    for frame in (circles, spatial.stores_within_radius(stores)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
