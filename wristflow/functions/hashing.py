"""Deterministic sampling from ID hashes, stable across retries, reruns and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unix_micros,
)

from wristflow.functions.values import quoted
from wristflow.schema import FEATURES, STAMP

DEFAULT_SEED = 42

# 80% of MD5 hex digests sort below this string.
_HOLDOUT_HASH_THRESHOLD = "cccccccd"


def _seeded_hash(seed: int, salt: str, key_col: str) -> Column:
    return md5(concat(lit(f"{seed}:{salt}:"), col(key_col).cast("string")))


def is_held_out(key_col: str = "sample_id", seed: int = DEFAULT_SEED) -> Column:
    """Check whether a sample is in the 20% holdout set, which is never used for training."""
    return _seeded_hash(seed, "split", key_col) >= _HOLDOUT_HASH_THRESHOLD


def assign_fold(key_col: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a zero-based cross-validation fold from the sample or watch ID in ``key_col``."""
    hash_prefix = conv(substring(_seeded_hash(seed, "fold", key_col), 1, 8), 16, 10)
    return (hash_prefix.cast("bigint") % n_folds).cast("int")


def uniform_sql(key_col: str, seed: int, draw_index: int) -> str:
    """Return SQL for a uniform value in [0, 1) per key, independent for each ``draw_index``."""
    hash_sql = f"xxhash64({int(seed)}L, {int(draw_index)}, {quoted(key_col)})"
    return f"(shiftrightunsigned({hash_sql}, 16) / {2**48}D)"


def sensor_content_hash() -> Column:
    """Return the SHA-256 hash of a sample's timestamp and features, excluding its label."""
    readings = struct(unix_micros(STAMP).alias(STAMP), *FEATURES)
    return sha2(to_json(readings, {"ignoreNullFields": "false"}), 256)
