"""A retail receipt warehouse on PySpark.

Receipt lines are ingested from workbooks, nightly deliveries or a database. They are validated and staged,
normalized into a snowflake schema, and rolled up into marts. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
