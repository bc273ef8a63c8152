"""Row-level functions composed entirely of Spark's built-in expressions.

Arguments are column names or Spark SQL expressions. Functions whose name ends in ``_sql`` return
SQL strings, so that they can be nested in larger expressions and in lambda bodies.
"""
