"""Training splits and folds that depend on nothing but a row's key.

Unlike ``randomSplit``, a row keeps its side when the input is repartitioned, a task is retried
or other rows arrive, so batch and streaming jobs agree on what was held out.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, md5, substring

# The default share of rows to train on.
TRAIN_FRACTION = 0.7


def is_held_out(*keys: str, train_share: float = TRAIN_FRACTION) -> Column:
    """False for about ``train_share`` of all keys and true for the others."""
    if not 0 < train_share < 1:
        raise ValueError(
            f"train_share must lie strictly between 0 and 1, not {train_share}"
        )
    return _hash_keys(*keys) >= f"{int(train_share * 2**32):08x}"


def assign_fold(*keys: str, folds: int) -> Column:
    """A fold number from 0 to ``folds - 1``."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    first_32_bits = conv(substring(_hash_keys(*keys), 1, 8), 16, 10).cast("bigint")
    return (first_32_bits % folds).cast("int")


def _hash_keys(*keys: str) -> Column:
    """The MD5 of the comma-joined keys in hex, which any other system can compute as well."""
    return md5(concat_ws(",", *(col(key).cast("string") for key in keys)))
