"""Column lists and Spark schemas of the detection relations."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen readings of one detection, in delivery order.
READING_COLUMNS = [
    "latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_t31", "frp", "daynight",
]
DOUBLE_COLUMNS = ["latitude", "longitude", "brightness", "scan", "track", "bright_t31", "frp"]
TEXT_COLUMNS = ["acq_time", "satellite", "instrument", "version", "daynight"]
# Delivery lineage carried by every stored detection.
DELIVERY_COLUMNS = ["source_file", "received_at"]
DETECTION_COLUMNS = READING_COLUMNS + DELIVERY_COLUMNS
# Columns stamped by a validation run.
LINEAGE_COLUMNS = ["ingested_at", "validation_status", "processing_date", "data_quality_score"]
BRONZE_COLUMNS = DETECTION_COLUMNS + LINEAGE_COLUMNS
SILVER_COLUMNS = BRONZE_COLUMNS + ["province"]
ENRICHED_COLUMNS = SILVER_COLUMNS + ["country", "region", "intensity_level", "fire_id"]
CLEANED_COLUMNS = BRONZE_COLUMNS + ["intensity_level", "fire_id"]
NATURAL_KEY = ["acq_date", "latitude", "longitude", "acq_time"]

_TYPES = {
    "latitude": T.DoubleType(), "longitude": T.DoubleType(), "brightness": T.DoubleType(),
    "scan": T.DoubleType(), "track": T.DoubleType(), "acq_date": T.DateType(),
    "acq_time": T.StringType(), "satellite": T.StringType(), "instrument": T.StringType(),
    "confidence": T.IntegerType(), "version": T.StringType(), "bright_t31": T.DoubleType(),
    "frp": T.DoubleType(), "daynight": T.StringType(), "source_file": T.StringType(),
    "received_at": T.TimestampType(), "ingested_at": T.TimestampType(),
    "validation_status": T.StringType(), "processing_date": T.DateType(),
    "data_quality_score": T.IntegerType(), "province": T.StringType(),
    "country": T.StringType(), "region": T.StringType(), "intensity_level": T.StringType(),
    "fire_id": T.LongType(),
}


def struct_for(columns: list[str]) -> T.StructType:
    """Nullable StructType for a list of known column names."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


DETECTION_SCHEMA = struct_for(DETECTION_COLUMNS)
BRONZE_SCHEMA = struct_for(BRONZE_COLUMNS)

DAILY_SUMMARY_COLUMNS = [
    "acq_date", "satellite", "province", "region", "total_fires", "unique_fires",
    "avg_frp", "max_frp", "total_frp", "high_intensity_fires", "medium_intensity_fires",
    "low_intensity_fires", "avg_confidence", "avg_quality_score", "avg_brightness",
    "avg_bright_t31",
]
RISK_COLUMNS = [
    "province", "total_incendios", "area_afectada_km2", "intensidad_ponderada", "avg_frp",
    "avg_confidence", "max_frp", "centroid_latitude", "centroid_longitude",
    "drone_battery_duration_min", "drone_speed_kmh", "drone_coverage_radius_km",
    "ideal_response_time_min", "risk_priority", "station_location", "coverage_west",
    "coverage_east", "coverage_south", "coverage_north",
]
