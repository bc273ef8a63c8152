"""Batch jobs.

A job is a function ``job(spark, data_dir, ...)`` that reads the tables in ``data_dir`` and returns a
DataFrame. Jobs that write take ``output_dir`` next; see :class:`skyweave.sources.output.JobOutput`.
Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
