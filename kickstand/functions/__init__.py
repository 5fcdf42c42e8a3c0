"""Column expressions that use only Spark built-in functions, so they run in generated JVM code.

The helpers take column names or SQL expressions and are written as SQL strings, because every
``Column`` operation is a Python-to-JVM call and these helpers appear in nearly every plan.
"""
