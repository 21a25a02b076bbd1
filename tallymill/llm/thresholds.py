"""Similarity thresholds as exact fractions, to avoid rounding errors for pairs on the boundary."""

from fractions import Fraction

_MAX_DENOMINATOR = 1_000_000


def as_fraction(threshold: float) -> Fraction:
    """Convert a float threshold to an exact fraction, e.g. 0.8 to 4/5."""
    if not 1 / _MAX_DENOMINATOR <= threshold <= 1:
        raise ValueError(
            f"a threshold must lie above 0 and be at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(_MAX_DENOMINATOR)
