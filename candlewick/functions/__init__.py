"""Column expressions: numbers, dates, strings, hashes, casts and arrays.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""
