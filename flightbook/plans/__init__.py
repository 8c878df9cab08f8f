"""Metric layer for querying named measures by named dimensions across fact tables."""
