"""The jobs: each ``(spark, root) -> DataFrame`` function reads the tables below ``root``
and returns its result lazily; the pure transforms beside them take DataFrames."""
