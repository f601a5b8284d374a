"""Array construction helpers where a null array should act as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_construct(items: list[Column], element_type: DataType) -> Column:
    """An array of the items, typed even when empty."""
    if not items:
        return F.array().cast(ArrayType(element_type))
    return F.array(*items).cast(ArrayType(element_type))


def array_append(arr: Column, item: Column) -> Column:
    """Append to an array, treating a null array as empty."""
    return F.concat(F.coalesce(arr, F.array()), F.array(item))


def array_concat(a: Column, b: Column) -> Column:
    """Concatenate two arrays, treating a null array as empty."""
    return F.concat(F.coalesce(a, F.array()), F.coalesce(b, F.array()))
