"""Jobs: each reads the tables of a data folder and returns a result DataFrame.

Job functions take ``(spark, data_dir)``. Reference SQL constants beside a job
state the same result in DuckDB's dialect over views named after the tables;
the test suite compares both.
"""
