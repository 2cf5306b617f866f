"""Batch jobs that write tables. Each is idempotent, so retrying after a failure does not duplicate rows."""
