"""Vector arithmetic on small numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_elements(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def subtract_vectors(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def scale_vector(vector: Column, factor: Column) -> Column:
    return F.transform(vector, lambda x: x * factor)


def dot(left: Column, right: Column) -> Column:
    return sum_elements(F.zip_with(left, right, lambda a, b: a * b))


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(sum_elements(F.transform(vector, lambda x: x * x)))
