"""Whole jobs and reports built from the operators, one function per job.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one Parquet file or folder per table, named after the table) and
returns a DataFrame.
"""
