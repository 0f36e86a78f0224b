"""PySpark pipelines that build star schemas, data marts and reports from retail feeds."""

__version__ = "0.1.0"
