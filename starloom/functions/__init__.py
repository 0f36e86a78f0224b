"""Row-level expressions that use only Spark's built-in functions.

Each function takes Spark SQL expression strings (such as column names) and returns one, so results
can be nested and passed to `selectExpr`, `where`, `F.expr` or `spark.sql`. A complete expression is
sent to the JVM in a single call, which keeps wide cleaning plans fast to build.
"""
