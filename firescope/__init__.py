"""firescope: PySpark jobs for satellite active-fire detections.

Validation and quarantine, zone assignment, bronze/silver/gold layers, the
daily fire summary and the regional risk ranking with drone stations, plus
audits, trends, sketches, streaming ingestion and fire-event clustering.
See `firescope.jobs` for one function per report and `firescope.plans` for
the DataFrame -> DataFrame building blocks.
"""

__version__ = "0.1.0"
