"""Shared fragments of the expected-result SQL (DuckDB dialect) that the tests run
over the same Parquet tables, registered as views named detections, zones and
feed_text.  Each job module composes its own complete statements from these.
"""

# Detection columns with NaN turned into NULL and text as stored.
TYPED_SELECT = """
    latitude, longitude,
    CASE WHEN isnan(brightness) THEN NULL ELSE brightness END AS brightness,
    CASE WHEN isnan(scan) THEN NULL ELSE scan END AS scan,
    CASE WHEN isnan(track) THEN NULL ELSE track END AS track,
    acq_date, acq_time, satellite, instrument, confidence, version,
    CASE WHEN isnan(bright_t31) THEN NULL ELSE bright_t31 END AS bright_t31,
    CASE WHEN isnan(frp) THEN NULL ELSE frp END AS frp,
    daynight, source_file, received_at"""

TYPED_ALL_SELECT = TYPED_SELECT.replace(
    "latitude, longitude,",
    "CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,\n"
    "    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,",
)

# The validity rule; NULL and NaN fail.
VALID_WHERE = """
    frp > 0 AND NOT isnan(frp) AND confidence > 30
    AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND acq_date IS NOT NULL"""

VALID_FLAG = f"coalesce(({VALID_WHERE}), false)"

VALID_ROWS = f"SELECT {TYPED_SELECT} FROM detections WHERE {VALID_WHERE}"

SCORE = "CASE WHEN confidence >= 80 THEN 100 WHEN confidence >= 50 THEN 75 ELSE 50 END"
INTENSITY = "CASE WHEN frp >= 50 THEN 'Alta' WHEN frp >= 20 THEN 'Media' ELSE 'Baja' END"
FALLBACK = "CASE WHEN latitude <= -35 THEN 'Patagonia' WHEN latitude > -28 THEN 'Norte' ELSE 'Pampa' END"


def rnd(expr: str, n: int) -> str:
    """Round half away from zero through a decimal, returned as double."""
    return f"round(CAST({expr} AS DECIMAL(38,10)), {n})::DOUBLE"


def tagged_rows(source_sql: str) -> str:
    """CTE body text: `source_sql` rows with province, region and zone_id.

    Rows get an id, the zones holding each point are ranked by priority, and
    the first wins; unmatched points get the latitude fallback label.
    """
    return f"""
    src AS (SELECT row_number() OVER () AS _rid, s.* FROM ({source_sql}) s),
    hits AS (
        SELECT src._rid, z.zone, z.region AS zregion, z.zone_id,
               row_number() OVER (PARTITION BY src._rid ORDER BY z.priority) AS _rank
        FROM src JOIN zones z
          ON src.latitude BETWEEN z.south AND z.north AND src.longitude BETWEEN z.west AND z.east),
    tagged AS (
        SELECT src.* EXCLUDE (_rid),
               CASE WHEN h._rid IS NOT NULL THEN h.zone ELSE {FALLBACK.replace('latitude', 'src.latitude')} END AS province,
               CASE WHEN h._rid IS NOT NULL THEN coalesce(h.zregion, 'Patagonia') ELSE 'Patagonia' END AS region,
               h.zone_id AS zone_id
        FROM src LEFT JOIN (SELECT * FROM hits WHERE _rank = 1) h ON src._rid = h._rid)"""
