"""encore: incremental dimensional ETL and listening analytics on Spark.

Raw feeds of a music-streaming service are validated file by file, normalised into ten
relational tables, and loaded into a warehouse of dimensions and facts, on which business
reports run. Every step is a DataFrame plan; the jobs publish their tables atomically.
"""

__version__ = "0.1.0"
