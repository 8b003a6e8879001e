"""The nearest places against a search of all pairs."""

import math
import random

import pytest

from marketlake.plans.nearest_sellers import nearest_places


def km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    part = (math.sin((lat_b - lat_a) / 2) ** 2
            + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


@pytest.mark.parametrize("n_places", [0, 2, 60])
def test_equals_search_of_all_pairs(spark, n_places):
    draw = random.Random(n_places)
    # A dense town, both sides of the date line, both poles, and nothing in between.
    corners = [(-23.5, -46.6)] * 6 + [(10, 179.99), (10, -179.99), (89.9, 20), (89.9, -160), (-89.95, 0)]

    def somewhere():
        lat, lng = draw.choice(corners)
        return max(-90.0, min(90.0, lat + draw.gauss(0, 0.05))), lng + draw.gauss(0, 0.05)

    points = [(i, *somewhere()) for i in range(80)] + [(100, 0.0, 0.0)]
    places = [(f"s{i:03}", *somewhere()) for i in range(n_places)]
    places += [(name + "x", lat, lng) for name, lat, lng in places[:10]]  # equally near ones
    found = nearest_places(spark.createDataFrame(points, "point int, lat double, lng double"),
                           spark.createDataFrame(places, "place string, lat double, lng double")).collect()
    expected = {}
    for point, *at in points:
        for rank, (d, place) in enumerate(sorted((km(at, p[1:]), p[0]) for p in places)[:3], 1):
            expected[point, rank] = (place, d)
    assert {(r["point"], r["rank"]) for r in found} == set(expected)
    for r in found:
        place, distance = expected[r["point"], r["rank"]]
        assert r["distance_km"] == pytest.approx(distance, abs=1e-6)
        assert r["place"] == place
