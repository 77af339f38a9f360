"""imobi: Spark analytics for residential property listings.

The library answers market questions over listing tables (prices by city,
district, distance from the center, bedroom count, price band), loads raw
listing export CSV files, rebuilds listing state from a change feed and keeps
such results up to date with Structured Streaming.  Every job is a plan of
built-in DataFrame operations, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
