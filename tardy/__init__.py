"""Departure-delay analytics for timetable feeds, built on Spark.

The package turns raw timetable feed data (planned stops, their live
revisions, feed responses and message topics) into a keyed history of
departure delays and the reports built on it.  Everything runs as Spark
DataFrame plans, so the same code serves one station or a whole network.

Layout
------
functions   Column -> Column building blocks (time parsing, message decoding)
sources     readers for tables, topics, feed responses and document collections
operators   DataFrame -> DataFrame operators (delays, table maintenance, reports)
streaming   Structured Streaming jobs (ingestion, live delays, joins)
plans       named jobs bound to a folder of tables: ``job(spark, root)``
"""

__version__ = "0.1.0"
