"""End-to-end jobs: each reads tables from a folder of parquet files and returns a DataFrame.

Functions take ``(spark, tables_dir)`` plus keyword parameters with the job's defaults.
"""
