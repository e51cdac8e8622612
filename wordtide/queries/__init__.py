"""Built-in queries over a dataset folder, each a function of ``(spark, folder)``.

Each query returns one DataFrame. Its keyword parameters, such as the start date, all have defaults
and are exposed as options of ``python -m wordtide analyze``. Queries that run a full job write its
output to the session's shared scratch folder. Each ``*_sql`` module provides DuckDB reference
queries that independently verify the results for the default parameters.
"""
