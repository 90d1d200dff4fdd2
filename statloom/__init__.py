"""statloom: turn stored football-statistics web pages and nested JSON documents into
analysis-ready tables with Spark DataFrame and Structured Streaming jobs."""

__version__ = "0.1.0"
