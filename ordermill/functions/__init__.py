"""Scalar and aggregate expressions, as Spark SQL strings for `selectExpr`, `where` and `expr`."""
