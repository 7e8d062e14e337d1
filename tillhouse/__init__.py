"""A retail sales warehouse on Spark: file ingestion, a star schema, reports, streaming jobs and models."""
