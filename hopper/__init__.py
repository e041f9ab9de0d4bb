"""hopper: metadata-driven data ingestion on Apache Spark.

Control tables describe loads; hopper turns each description into Spark
DataFrame and Structured Streaming jobs: relational extracts (full,
incremental, time-sliced), landing-file ingestion (decrypt, unzip, parse),
column protection (tokens, encryption), table writes (overwrite, append,
keyed merge) and load statistics.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
