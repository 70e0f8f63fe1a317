"""All jobs and reports as functions of ``(spark, data_dir)``, where ``data_dir`` holds Parquet extracts.

Jobs write to a scratch warehouse, so they can run on real extracts without modifying production tables.
Most functions are paired with an independent DuckDB SQL implementation, which the tests use as a
reference. The reference SQL omits generated ids.
"""
