"""Query entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Every query accepts the options of :class:`shiftguard.queries.run.QueryContext` as keyword arguments and is
available as a ``python -m shiftguard`` command. Queries that can be expressed in plain SQL have an equivalent
``.sql`` file of the same name alongside them, and the tests compare the two results.
"""
