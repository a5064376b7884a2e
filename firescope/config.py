"""Configuration for the detection jobs.

Every threshold, box and label the jobs use lives here as a frozen dataclass whose
defaults describe the MODIS active-fire feed over Argentina.  Another territory or
sensor needs only a different configuration, not different code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class Box:
    """Axis-aligned latitude/longitude box; all four bounds are inclusive."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class ValidationRules:
    """A detection is valid when frp and confidence are strictly above these
    values and latitude, longitude and acq_date are present.  NULL or NaN fails."""

    min_frp: float = 0.0
    min_confidence: int = 30


@dataclass(frozen=True)
class ScoreBands:
    """Data quality score from confidence: >= high_confidence gives high_score,
    >= medium_confidence gives medium_score, anything else low_score."""

    high_confidence: int = 80
    medium_confidence: int = 50
    high_score: int = 100
    medium_score: int = 75
    low_score: int = 50
    rejected_score: int = 0


@dataclass(frozen=True)
class IntensityBands:
    """Intensity level from fire radiative power (MW): Alta = high, Media = medium,
    Baja = low.  NULL, zero and negative power fall into the low band."""

    high_frp: float = 50.0
    medium_frp: float = 20.0
    high_label: str = "Alta"
    medium_label: str = "Media"
    low_label: str = "Baja"


@dataclass(frozen=True)
class RiskBands:
    """Province risk priority from the rounded summed power (same labels as intensity)."""

    high_frp_sum: float = 1000.0
    medium_frp_sum: float = 500.0
    high_label: str = "Alta"
    medium_label: str = "Media"
    low_label: str = "Baja"


@dataclass(frozen=True)
class FallbackLabels:
    """Labels for points no zone box holds, by latitude, and the region they and
    zones without a region get."""

    south_max_latitude: float = -35.0
    south_label: str = "Patagonia"
    north_min_latitude: float = -28.0
    north_label: str = "Norte"
    middle_label: str = "Pampa"
    default_region: str = "Patagonia"


@dataclass(frozen=True)
class DroneParams:
    """Constants printed in the station plan; the radius is also the coverage box
    half-width (in degrees, as the published reports do, or converted from km)."""

    battery_duration_min: int = 25
    speed_kmh: int = 60
    coverage_radius_km: int = 25
    ideal_response_time_min: int = 15


@dataclass(frozen=True)
class TextWidths:
    """Declared widths of the coded text columns; the silver layer cuts to these."""

    acq_time: int = 10
    satellite: int = 10
    instrument: int = 10
    version: int = 10
    daynight: int = 5


# Pixel centres of the national territory used by the geofenced layer.
NATIONAL_BOX = Box(south=-55.0, north=-21.0, west=-73.0, east=-53.0)

COUNTRY = "Argentina"
STATUS_VALID = "valid"
STATUS_REJECTED = "rejected"
KM_PER_DEGREE_LATITUDE = 111.32
EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class FireConfig:
    """Everything a run needs besides its input tables."""

    rules: ValidationRules = field(default_factory=ValidationRules)
    scores: ScoreBands = field(default_factory=ScoreBands)
    intensity: IntensityBands = field(default_factory=IntensityBands)
    risk: RiskBands = field(default_factory=RiskBands)
    fallback: FallbackLabels = field(default_factory=FallbackLabels)
    drone: DroneParams = field(default_factory=DroneParams)
    widths: TextWidths = field(default_factory=TextWidths)
    national_box: Box = NATIONAL_BOX
    country: str = COUNTRY
    # Grid cell edge (degrees) for the zone lookup equi-join.
    zone_cell_degrees: float = 1.0
    # Largest zone grid cell table (rows, estimated bytes) broadcast to every task.
    zone_cells_broadcast_limit: int = 200_000
    zone_cells_broadcast_bytes: int = 64 * 1024 * 1024
    # Groups of more rows than this are numbered by the range-split path.
    hot_group_rows: int = 2_000_000


DEFAULT_CONFIG = FireConfig()

# Pinned run time used when a caller does not pass one: runs are reproducible.
DEFAULT_RUN_TS = datetime(2025, 3, 20, 0, 0, 0, tzinfo=timezone.utc)


def config_from_dict(values: dict) -> FireConfig:
    """A FireConfig from plain data (e.g. parsed JSON), defaults for what is left out.

    Nested sections use the field names of the dataclasses above, for example
    {"rules": {"min_confidence": 40}, "national_box": {"south": -56, ...}}.
    Unknown keys are an error, so a typo cannot silently keep a default.
    """
    import dataclasses

    def build(cls, data):
        names = {f.name: f for f in dataclasses.fields(cls)}
        unknown = set(data) - set(names)
        if unknown:
            raise ValueError(f"unknown {cls.__name__} settings: {sorted(unknown)}")
        kwargs = {}
        for key, value in data.items():
            default = getattr(cls(), key) if cls is not Box else None
            if dataclasses.is_dataclass(default) and isinstance(value, dict):
                kwargs[key] = build(type(default), {**dataclasses.asdict(default), **value})
            else:
                kwargs[key] = value
        return cls(**kwargs)

    return build(FireConfig, values)
