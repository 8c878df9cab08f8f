"""Incremental table updates for late-arriving delivery data and contract changes."""
