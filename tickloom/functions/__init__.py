"""Column expressions for tick measures, aggregate statistics and forecast error metrics.

These functions take column names and build each expression from a single SQL fragment. Tables
have up to 180 columns, so composing expressions operator by operator with the Column API would
add seconds of Py4J overhead per query.
"""
