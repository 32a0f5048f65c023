"""Cloud cost reports on Spark: idempotent loads, account hierarchy mapping and daily aggregates."""

__version__ = "0.1.0"
