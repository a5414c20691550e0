"""Built-in reports. Each is a function that takes ``(spark, source, ...)`` and returns a DataFrame.

``source`` is a folder of raw Parquet tables or a :class:`~snaptally.sources.store.FleetStore`.
"""
