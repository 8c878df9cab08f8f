"""Business rules as Spark SQL expressions.

The rules are SQL strings rather than Column objects because the catalog stores views as SQL text.
This lets the published views, batch jobs and streaming jobs share one definition.
"""
