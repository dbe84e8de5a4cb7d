"""An idempotent bronze, silver and gold patient warehouse on Apache Spark."""

__version__ = "0.1.0"
