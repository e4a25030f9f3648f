"""warestar: a layered order warehouse on Spark.

Delimited files are loaded into RAW tables, cleaned and typed into CORE by
checkpointed change streams, reshaped into a star schema (one fact table and
six dimensions), kept current with insert-only merges, and served through a
customers-by-nation dashboard.  Everything runs as DataFrame jobs over Parquet.
"""

__all__ = ["specs"]
