"""qafila: a retail data platform on Apache Spark.

Bronze ingestion of database snapshots and landed feeds, silver cleaning with
declared quality rules, a gold star schema, customer and demand analytics, and
health reporting -- all as composable DataFrame and Structured Streaming
functions.
"""

__version__ = "0.1.0"
