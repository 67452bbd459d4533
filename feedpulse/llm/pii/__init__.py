"""PII detection and redaction using only built-in Spark functions."""
