"""sluice: keyed event-stream analytics on Spark.

Parses, routes, windows, ranks and joins keyed sensor readings and text feeds,
as plain ``DataFrame -> DataFrame`` functions for tables and Structured Streaming.
"""

__version__ = "0.1.0"
