"""Geographic regions of airports for regional reporting.

Airports are clustered with Spark ML's k-means on points of the unit
sphere (x, y, z), so regions do not split at the date line and distances
near the poles are not stretched as they are in raw degrees.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.operators.distances import airport_coordinates


def airport_clusters(locations: DataFrame, regions: int = 8, seed: int = 11) -> DataFrame:
    """One row per airport with a trusted coordinate: its region and the region's centre.

    Columns: ap_cd_val, lat_deg, lon_deg, region, region_airports,
    region_lat, region_lon (the centre projected back to degrees).
    """
    coords = airport_coordinates(locations).filter(
        F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull()
    )
    lat, lon = F.radians("lat_deg"), F.radians("lon_deg")
    points = coords.select(
        "ap_cd_val",
        "lat_deg",
        "lon_deg",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=regions, seed=seed, featuresCol="features", predictionCol="region").fit(features)
    assigned = model.transform(features).select("ap_cd_val", "lat_deg", "lon_deg", "x", "y", "z", "region")
    centres = assigned.groupBy("region").agg(
        F.count(F.lit(1)).alias("region_airports"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.avg("z").alias("cz"),
    )
    centres = centres.select(
        "region",
        "region_airports",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("region_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("region_lon"),
    )
    return assigned.join(F.broadcast(centres), "region").select(
        "ap_cd_val", "lat_deg", "lon_deg", F.col("region").cast("int").alias("region"),
        "region_airports", "region_lat", "region_lon",
    )
