"""Advertising revenue, billing and pacing analytics on Apache Spark."""
