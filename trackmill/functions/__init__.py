"""Column-level cleaning rules, written with Spark's built-in functions only.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or
``functions.expr``. They can be nested, including inside SQL lambdas, and none depends on the session time zone.
"""
