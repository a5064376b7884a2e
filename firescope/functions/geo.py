"""Planar and spherical geometry on latitude/longitude doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firescope.config import EARTH_RADIUS_KM, KM_PER_DEGREE_LATITUDE, Box
from firescope.functions.columns import col


def in_box(box: Box, lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Inclusive box test; NULL coordinates give NULL (a filter drops them)."""
    la, lo = col(lat), col(lon)
    return la.between(F.lit(box.south), F.lit(box.north)) & lo.between(F.lit(box.west), F.lit(box.east))


def in_box_flag(box: Box, lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Inclusive box test that is never NULL."""
    return F.coalesce(in_box(box, lat, lon), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def decimal_text(c: str | Column, scale: int) -> Column:
    """Fixed-point text with exactly `scale` decimals (trailing zeros kept)."""
    return col(c).cast(f"decimal(38,{scale})").cast("string")


def wkt_point(lon: str | Column, lat: str | Column, scale: int = 6) -> Column:
    """WKT 'POINT(lon lat)', each printed with `scale` decimals; NULL parts are skipped."""
    return F.concat_ws("", F.lit("POINT("), decimal_text(lon, scale), F.lit(" "),
                       decimal_text(lat, scale), F.lit(")"))


def km_to_lat_degrees(km: float) -> float:
    return km / KM_PER_DEGREE_LATITUDE


def km_to_lon_degrees(km: float, lat: str | Column) -> Column:
    """Longitude span of `km` at a latitude (degrees)."""
    return F.lit(km) / (F.lit(KM_PER_DEGREE_LATITUDE) * F.cos(F.radians(col(lat))))
