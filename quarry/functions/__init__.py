"""Column expressions shared by the jobs: text normalisation, missing values, hashing."""

from quarry.functions.columns import (
    as_lower_key,
    as_upper_key,
    exact_ceil_fraction,
    nan_to_null,
    seeded_unit,
)

__all__ = ["as_lower_key", "as_upper_key", "exact_ceil_fraction", "nan_to_null", "seeded_unit"]
