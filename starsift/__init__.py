"""Review analytics on Spark: ingest, clean, profile and model customer reviews."""

__version__ = "0.1.0"
