"""Range bucketing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value: Column, boundaries: Column, boundary_count: int) -> Column:
    """Count the ascending ``boundaries`` less than or equal to ``value`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [
        1 << power for power in reversed(range(max(boundary_count, 1).bit_length()))
    ]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
