"""Catalog tables with declared schema and column defaults.

The bronze table is declared once, with defaults for the lineage columns, so
any writer that omits them still gets the write time, status 'valid' and the
write date.  The natural key is documented on the table but, as Parquet tables
cannot enforce keys, violations are reported by a query instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firescope.schema import BRONZE_COLUMNS
from firescope.sources.tables import replace_parquet
from firescope.sources.versions import current_folder, replace_version, version_folder

VERSIONS = "firescope.versions"  # table property: the folder that holds the table's versions

_BRONZE_DDL_COLUMNS = """
    latitude DOUBLE, longitude DOUBLE, brightness DOUBLE, scan DOUBLE, track DOUBLE,
    acq_date DATE, acq_time STRING, satellite STRING, instrument STRING, confidence INT,
    version STRING, bright_t31 DOUBLE, frp DOUBLE, daynight STRING,
    source_file STRING, received_at TIMESTAMP,
    ingested_at TIMESTAMP DEFAULT current_timestamp(),
    validation_status STRING DEFAULT 'valid',
    processing_date DATE DEFAULT current_date(),
    data_quality_score INT"""


def create_bronze_table(spark: SparkSession, name: str, root: str) -> None:
    """Create the typed bronze table if it does not exist yet; its versions lie under `root`."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_BRONZE_DDL_COLUMNS}) USING parquet LOCATION '{version_folder(root, 0)}' "
        "COMMENT 'Valid detections; natural key (acq_date, latitude, longitude, acq_time), not enforced'"
    )
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{VERSIONS}' = '{root}')")


def replace_table_contents(df: DataFrame, name: str, columns: list[str] = BRONZE_COLUMNS) -> None:
    """Replace the rows of a table that `create_bronze_table` made; columns are matched by name.

    The rows go to a new version, to which the table then points, so a failed
    run leaves the previous rows.
    """
    spark = df.sparkSession
    root = spark.sql(f"SHOW TBLPROPERTIES {name} ('{VERSIONS}')").first()["value"]
    replace_version(spark, root, lambda folder: replace_parquet(df.select(*columns), folder))
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{current_folder(spark, root)}'")


def insert_without_lineage(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows that carry no lineage columns; the table defaults fill them."""
    view = f"_incoming_{abs(hash(name)) % 10**8}"
    df.createOrReplaceTempView(view)
    cols = [c for c in BRONZE_COLUMNS if c in df.columns]
    col_list = ", ".join(cols)
    spark.sql(f"INSERT INTO {name} ({col_list}) SELECT {col_list} FROM {view}")
    spark.catalog.dropTempView(view)


def publish_tables(spark: SparkSession, database: str, locations: dict[str, str], schemas: dict[str, T.StructType]) -> None:
    """Let the tables `database.name` show what lies in the given folders, creating what is absent.

    The data stays where it was written; only the catalog entries change, and
    other tables of the schema are left alone.  Columns are declared, so a
    relation without rows, and maybe without files, is an empty table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, location in locations.items():
        table = f"{database}.{name}"
        declared = [(f.name, f.dataType) for f in schemas[name].fields]
        if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema.fields] == declared:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, path=location, source="parquet", schema=schemas[name])


def table_profile(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per column of the tables `database.name`: its place, type, the table's rows and those where it isn't NULL."""
    profiles = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        fields = table.schema.fields
        counts = table.agg(F.count("*").alias("row_count"), *[F.count(F.col(f"`{f.name}`")).alias(f"filled{i}") for i, f in enumerate(fields)])
        listed = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                           "row_count", F.col(f"filled{i}").alias("filled")) for i, f in enumerate(fields)]
        profiles.append(counts.select(F.lit(name).alias("relation"), F.inline(F.array(*listed))))
    return reduce(DataFrame.union, profiles)
