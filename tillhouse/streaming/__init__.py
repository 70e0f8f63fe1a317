"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Late data is always accepted, so there are no watermarks. State bounded by the number of calendar periods is
kept in Spark's state store. State that grows with data volume is kept in the warehouse tables, where each
micro-batch reads and rewrites only the affected day or month partitions.
"""
