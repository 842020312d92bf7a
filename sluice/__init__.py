"""sluice: flatten and enrich nested JSON events on Spark, in batch and streaming.

Messages (from a Kafka topic or landed JSON-lines files) are validated, each
message's ``data`` array is turned into one record per item laid over the
message's own fields, country codes are recoded to sales areas from a versioned
area map, and the records are written back as JSON.  Whitespace-separated score
sheets load into a typed table.  All transforms are built-in DataFrame
expressions, so batch and Structured Streaming share one code path.
"""

__version__ = "0.1.0"
