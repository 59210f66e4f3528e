"""The sellers nearest to each buyer prefix, by a search in growing cells.

Places are put on the unit sphere and into cubes of one side length. What lies
outside a place's cube and the 26 around it is at least that length away, so a
place whose k nearest sellers within them are nearer than that is done. The
others, in sparse regions, are searched again with larger cubes, until one
cube and its neighbours hold the whole sphere. No pair of far places is ever
made unless a region has no nearer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.orders import EARTH_RADIUS_KM, great_circle_km
from bazaarlens.operators.ranking import top_k_per_group
from bazaarlens.plans.output import checkpoint_root

ZIP = "customer_zip_code_prefix"
FIRST_SIDE = 1 / 128
"""Cube side in sphere radii: 50 km."""
GROWTH = 4
WHOLE = 2.0


def _with_cell(places: DataFrame, side: float) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return places.withColumns({axis: F.floor(value / side).cast("int") for axis, value in axes.items()})


def nearest_sellers(buyers: DataFrame, merchants: DataFrame, geo_points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest sellers of every buyer prefix, with rank and great-circle distance.

    A prefix lies at the plain mean of its coordinate samples; prefixes without
    samples are left out. Equal distances are ordered by seller_id.
    """
    checkpoint_root(buyers.sparkSession)
    places = geo_points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )
    places = places.where("lat IS NOT NULL AND lng IS NOT NULL").checkpoint()
    sellers = merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).dropna().distinct().join(places, "zip")
    # Of many sellers in one place only the first k by id can be among anyone's k nearest.
    sellers = top_k_per_group(sellers, ["lat", "lng"], [F.col("seller_id")], k, "place").select("seller_id", "lat", "lng").checkpoint()
    waiting = buyers.select(F.col(ZIP).alias("zip")).distinct().join(places, "zip").checkpoint()

    found, side = [], FIRST_SIDE if sellers.count() > k else WHOLE
    while True:
        around = _with_cell(waiting, side)
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        cells = _with_cell(sellers.select("seller_id", F.col("lat").alias("lat"), F.col("lng").alias("lng")), side)
        cells = cells.withColumnsRenamed({"lat": "seller_lat", "lng": "seller_lng"})
        met = around.join(cells, ["x", "y", "z"]).select(
            "zip", "seller_id", great_circle_km(F.col("lat"), F.col("lng"), F.col("seller_lat"), F.col("seller_lng")).alias("distance_km")
        )
        nearest = top_k_per_group(met, ["zip"], [F.col("distance_km"), F.col("seller_id")], k, "seller_rank").checkpoint()
        if side >= WHOLE:
            found.append(nearest)
            break
        sure_km = 2 * EARTH_RADIUS_KM * math.asin(side / 2) * (1 - 1e-9)
        done = nearest.where((F.col("seller_rank") == k) & (F.col("distance_km") < sure_km)).select("zip")
        found.append(nearest.join(done, "zip", "left_semi"))
        waiting = waiting.join(done, "zip", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        side = min(side * GROWTH, WHOLE)
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(F.col("zip").alias(ZIP), "seller_rank", "seller_id", "distance_km")


# Reference SQL (DuckDB dialect): measures every prefix against every seller.

NEAREST_SELLERS_SQL = """
WITH places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM geo_points GROUP BY 1
),
pairs AS (
  SELECT b.zip AS customer_zip_code_prefix, m.seller_id,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((s.lat - b.lat) / 2), 2) + cos(b.lat) * cos(s.lat) * pow(sin((s.lng - b.lng) / 2), 2)))) AS distance_km
  FROM places b, (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip FROM merchants) m JOIN places s ON s.zip = m.zip
  WHERE b.zip IN (SELECT customer_zip_code_prefix FROM buyers)
)
SELECT customer_zip_code_prefix, row_number() OVER (PARTITION BY customer_zip_code_prefix ORDER BY distance_km, seller_id)::INT AS seller_rank,
       seller_id, distance_km
FROM pairs QUALIFY seller_rank <= 5
"""
