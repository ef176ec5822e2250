"""Model registry lookups. Each row holds one version's class labels and lifecycle timestamps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, col, get, unix_micros

from wristflow.functions.values import array_literal
from wristflow.operators.sizing import collect_bounded

MAX_MODEL_VERSIONS = 10_000


def collect_model_versions(registry: DataFrame) -> list[Row]:
    """Collect the registry rows sorted by training time, with timestamps as epoch microseconds."""
    registry_micros = registry.withColumns(
        {name: unix_micros(name) for name in ("trained_at", "promoted_at")}
    )
    versions = collect_bounded(registry_micros, MAX_MODEL_VERSIONS, "model versions")
    return sorted(
        versions, key=lambda version: (version.trained_at, version.model_version)
    )


def lookup_class_labels(labels_by_version: Mapping[int, Sequence[str]]) -> Column:
    """Return the class labels for each row's ``model_version``, or null for an unknown version."""
    position = array_position(
        array_literal(list(labels_by_version), "array<bigint>"), col("model_version")
    )
    return get(
        array_literal(list(labels_by_version.values()), "array<array<string>>"),
        position.cast("int") - 1,
    )


def lookup_registry_labels(registry: DataFrame) -> Column:
    """Look up ``class_labels`` in the registry for each row's ``model_version``."""
    versions = collect_model_versions(registry)
    return lookup_class_labels(
        {version.model_version: version.class_labels for version in versions}
    )
