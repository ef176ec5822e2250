"""Feature encoding shared by training and scoring: one vector per sample, with no missing values.

The vector holds the sixteen measurements, imputed with their training means, followed by a one-hot
encoding of each categorical column. It is equivalent to chaining MLlib's ``Imputer``,
``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``, but runs as a single generated
projection and handles infinities, all-missing columns and empty strings, which break those stages.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, concat, lit

from wristflow.functions.values import array_literal, finite_sql, string_array_literal
from wristflow.operators.features import (
    Vocabularies,
    assemble_features,
    sort_by_frequency,
    collect_value_counts,
    one_hot_encode_sparse,
    collect_value_counters,
)
from wristflow.operators.profiling import value_counts
from wristflow.schema import CATEGORIES, MEASUREMENTS

# Longer vectors use a sparse representation. The values are the same either way.
_MAX_DENSE_SLOTS = 128


@dataclass(frozen=True)
class Census:
    """Training data statistics needed to fit an encoding. Instances can be merged with ``+``."""

    n_samples: int
    sums: list[float]
    n_finite: list[int]
    counts: dict[str, Counter]

    def __add__(self, other: "Census") -> "Census":
        return Census(
            self.n_samples + other.n_samples,
            list(map(add, self.sums, other.sums)),
            list(map(add, self.n_finite, other.n_finite)),
            {name: counts + other.counts[name] for name, counts in self.counts.items()},
        )

    def vocabulary(self, column: str) -> list[str]:
        return sort_by_frequency(self.counts[column])

    def encoding(self) -> "FeatureEncoding":
        """Build an encoding with every category value. All-missing measurements get a mean of 0."""
        means = [total / max(n, 1) for total, n in zip(self.sums, self.n_finite)]
        return FeatureEncoding.of(
            means, {name: self.vocabulary(name) for name in CATEGORIES}
        )


class FeatureSlot(NamedTuple):
    """A vector slot: a measurement with its fill value (``stand_in``), or a category ``value``."""

    column: str
    stand_in: float | None = None
    value: str | None = None


def collect_column_stats(
    samples: DataFrame, text_columns: Sequence[str] = CATEGORIES
) -> Census:
    """Count the values of ``text_columns`` and sum the measurements, reading each column once."""
    finite_exprs = list(map(finite_sql, MEASUREMENTS))
    numeric_stats = samples.selectExpr(
        "count(*) AS n",
        f"array({', '.join(f'coalesce(sum({expr}), 0D)' for expr in finite_exprs)}) AS sums",
        f"array({', '.join(f'count({expr})' for expr in finite_exprs)}) AS n_finite",
    )
    stats = value_counts(samples, text_columns).unionByName(
        numeric_stats, allowMissingColumns=True
    )
    rows = collect_value_counts(stats, text_columns)
    [totals] = (row for row in rows if row.column_name is None)
    return Census(
        totals.n,
        totals.sums,
        totals.n_finite,
        collect_value_counters(rows, text_columns),
    )


def _one_hot_array(column: str, values: list[str]) -> Column:
    """One-hot encode a column by slicing a constant array of zeros with a 1 in the middle.

    The slice is offset by the value's 1-based position. Unseen values get position 0 and all zeros.
    """
    zeros = [0] * len(values)
    position = coalesce(
        array_position(string_array_literal(values), col(column)), lit(0)
    ).cast("int")
    template = array_literal([*zeros, 1, *zeros], "array<double>")
    return F.slice(template, len(values) + 2 - position, len(values))


class FeatureEncoding(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted encoding that adds a ``features`` vector to a batch or streaming DataFrame."""

    means = Param(
        Params._dummy(), "means", "stand-in for each measurement when it is missing"
    )
    vocabularies = Param(
        Params._dummy(), "vocabularies", "known values of each category"
    )

    @classmethod
    def of(cls, means: list[float], vocabularies: Vocabularies) -> "FeatureEncoding":
        """Create an encoding from precomputed statistics."""
        return cls()._set(means=means, vocabularies=vocabularies)

    def statistics(self) -> dict:
        """Return the keyword arguments that ``of`` needs to rebuild this encoding."""
        return {name: self.getOrDefault(name) for name in ("means", "vocabularies")}

    def slots(self) -> list[FeatureSlot]:
        """Return a description of each feature, in vector order."""
        means = self.getOrDefault(self.means)
        vocabularies = self.getOrDefault(self.vocabularies)
        return [
            *(
                FeatureSlot(name, stand_in=mean)
                for name, mean in zip(MEASUREMENTS, means)
            ),
            *(
                FeatureSlot(name, value=value)
                for name in CATEGORIES
                for value in vocabularies[name]
            ),
        ]

    def _measurements(self) -> Column:
        imputed_sql = ", ".join(
            f"coalesce({finite_sql(name)}, {mean!r}D)"
            for name, mean in zip(
                MEASUREMENTS, self.getOrDefault(self.means), strict=True
            )
        )
        return F.expr(f"array({imputed_sql})")

    def as_array(self) -> Column:
        """Return the features as an ``array<double>`` column."""
        vocabularies = self.getOrDefault(self.vocabularies)
        indicators = (_one_hot_array(name, vocabularies[name]) for name in CATEGORIES)
        return concat(self._measurements(), *indicators).alias("features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_slots = len(self.slots())
        if n_slots <= _MAX_DENSE_SLOTS:
            dense = array_to_vector(self.as_array())
            return dataset.select("*", _with_size_metadata(dense, "features", n_slots))
        vocabularies = self.getOrDefault(self.vocabularies)
        nonempty_vocabs = {
            name: vocabularies[name] for name in CATEGORIES if vocabularies[name]
        }
        numeric_vector = _with_size_metadata(
            array_to_vector(self._measurements()), "numbers", len(MEASUREMENTS)
        )
        encoded = one_hot_encode_sparse(dataset, nonempty_vocabs).select(
            "*", numeric_vector
        )
        assembled = assemble_features(
            encoded, ["numbers", *(f"{name}_vector" for name in nonempty_vocabs)]
        )
        return assembled.select(
            *dataset.columns, _with_size_metadata(col("features"), "features", n_slots)
        )


def _with_size_metadata(vector: Column, name: str, n_slots: int) -> Column:
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": n_slots}})


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a ``FeatureEncoding``, either standalone or as a stage of an MLlib ``Pipeline``."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoding:
        return collect_column_stats(dataset).encoding()
