"""End-to-end jobs over a folder of review tables.

Every job takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<table>.parquet``, and returns a lazy DataFrame. Next to each job
sits a DuckDB statement that states the same result over the same tables
(registered as views under their table names); the test suite runs both and
compares them.
"""
