"""Named SQL scalar functions for use in table queries."""

from __future__ import annotations

from pyspark.sql import SparkSession


def define_function(spark: SparkSession, name: str, args: list[tuple], returns: str, body: str) -> None:
    """Register ``name(args) RETURNS returns RETURN body`` as a temporary SQL function.

    ``args`` holds (name, type) or (name, type, default) tuples; defaulted
    arguments may be left out by callers.  The body is a SQL expression that
    the analyzer inlines, so calls stay inside generated code.
    """
    params = []
    for arg in args:
        text = f"{arg[0]} {arg[1]}"
        if len(arg) > 2:
            text += f" DEFAULT {arg[2]}"
        params.append(text)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({', '.join(params)}) RETURNS {returns} RETURN {body}")
