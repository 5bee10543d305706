"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a 64-bit integer. Return null for a non-finite vector."""
    return F.when(
        is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )
