"""A ridership warehouse and live arrival feed for rail networks, built on Apache Spark."""
