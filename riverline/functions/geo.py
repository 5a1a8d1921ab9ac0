"""UTM to WGS84 conversion as plain column arithmetic.

The inverse transverse Mercator projection uses Krüger's series to fourth
order in the third flattening n (Karney 2011, "Transverse Mercator with an
accuracy of a few nanometers"), which is accurate to well under a millimetre
inside a UTM zone.  Everything is built from Spark's trigonometric built-ins,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM grid constants.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_NORTH = 0.0


def _series(f: float) -> tuple[float, list[float], list[float]]:
    """Rectifying radius A and the inverse series coefficients beta, delta."""
    n = f / (2.0 - f)
    n2, n3, n4 = n * n, n**3, n**4
    big_a = WGS84_A / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0)
    beta = [
        n / 2.0 - 2.0 * n2 / 3.0 + 37.0 * n3 / 96.0 - n4 / 360.0,
        n2 / 48.0 + n3 / 15.0 - 437.0 * n4 / 1440.0,
        17.0 * n3 / 480.0 - 37.0 * n4 / 840.0,
        4397.0 * n4 / 161280.0,
    ]
    delta = [
        2.0 * n - 2.0 * n2 / 3.0 - 2.0 * n3 + 116.0 * n4 / 45.0,
        7.0 * n2 / 3.0 - 8.0 * n3 / 5.0 - 227.0 * n4 / 45.0,
        56.0 * n3 / 15.0 - 136.0 * n4 / 35.0,
        4279.0 * n4 / 630.0,
    ]
    return big_a, beta, delta


def central_meridian(zone: int) -> float:
    return zone * 6.0 - 183.0


def utm_to_wgs84(
    df: DataFrame,
    easting: str,
    northing: str,
    zone: int = 32,
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Add ``lon`` and ``lat`` (degrees) converted from northern-hemisphere UTM
    ``easting`` / ``northing`` metres of ``zone``.  Inputs are widened to
    DOUBLE before any arithmetic; null in gives null out."""
    big_a, beta, delta = _series(WGS84_F)
    scale = UTM_K0 * big_a
    lon0 = math.radians(central_meridian(zone))
    tmp = ["__xi", "__eta", "__xi1", "__eta1", "__chi"]

    xi = F.col("__xi")
    eta = F.col("__eta")
    xi1_terms = [beta[j] * F.sin(2 * (j + 1) * xi) * F.cosh(2 * (j + 1) * eta) for j in range(4)]
    eta1_terms = [beta[j] * F.cos(2 * (j + 1) * xi) * F.sinh(2 * (j + 1) * eta) for j in range(4)]
    chi = F.col("__chi")
    lat_terms = [delta[j] * F.sin(2 * (j + 1) * chi) for j in range(4)]

    out = (
        df.withColumn("__xi", (F.col(northing).cast("double") - UTM_FALSE_NORTHING_NORTH) / scale)
        .withColumn("__eta", (F.col(easting).cast("double") - UTM_FALSE_EASTING) / scale)
        .withColumn("__xi1", xi - sum(xi1_terms[1:], xi1_terms[0]))
        .withColumn("__eta1", eta - sum(eta1_terms[1:], eta1_terms[0]))
        .withColumn("__chi", F.asin(F.sin(F.col("__xi1")) / F.cosh(F.col("__eta1"))))
        .withColumn(lon, F.degrees(F.lit(lon0) + F.atan2(F.sinh(F.col("__eta1")), F.cos(F.col("__xi1")))))
        .withColumn(lat, F.degrees(chi + sum(lat_terms[1:], lat_terms[0])))
    )
    return out.drop(*tmp)
