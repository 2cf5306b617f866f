"""Web-traffic analytics on PySpark: compute traffic facts and session KPIs from page-hit logs."""

__version__ = "0.1.0"
