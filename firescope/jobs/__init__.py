"""One function per report: `(spark, tables_dir) -> DataFrame`.

Each reads the delivered tables (detections, zones, feed_text) from a folder,
runs the report on Spark and returns the result; jobs that publish a table
write it first and return it read back.  Next to the functions, `*_SQL`
constants state the expected result in DuckDB SQL for the tests.
"""
