"""A salted many-to-many join that stays parallel when a join key is skewed on both sides.

Adaptive query execution splits partitions by input size. It cannot detect that a few megabytes for
one key will produce billions of output rows, so such keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wristflow.operators.sizing import get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 1_000


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return the skewed join keys with the number of salt buckets needed on each side."""
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {rows_per_bucket}) AS left_pieces"),
            expr(f"ceil(count_if(NOT is_left) / {rows_per_bucket}) AS right_pieces"),
        )
        .filter("left_pieces > 1 OR right_pieces > 1")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``keys``, salting skewed keys on both sides.

    Each row is hashed to one salt bucket on its own side and replicated for every bucket on the
    other, so each pair of matching rows is joined exactly once.
    """
    skewed_keys = _find_skewed_keys(left, right, keys, rows_per_bucket)
    salted_keys = [*keys, "left_piece", "right_piece"]
    # An explicit partition count stops AQE from coalescing salted partitions with small inputs.
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash_sql = f"xxhash64({', '.join(df.columns)})"
        return (
            df.join(skewed_keys, list(keys), "left")
            .filter(f"coalesce({other_side}_pieces, 1) > 0")
            .selectExpr(
                *df.columns,
                f"pmod({row_hash_sql}, coalesce({side}_pieces, 1)) AS {side}_piece",
                f"explode(sequence(0, coalesce({other_side}_pieces, 1) - 1)) AS {other_side}_piece",
            )
            .repartition(n_partitions, *salted_keys)
        )

    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_keys
    )
    return joined.drop("left_piece", "right_piece")
