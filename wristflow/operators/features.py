"""Individual feature transforms: vocabularies, indexing, one-hot encoding, assembly, tokenization.

The classifier uses ``encoding.FeatureEncoder``, a fused implementation of these steps.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    desc,
    format_string,
    lit,
    lower,
    raise_error,
    rtrim,
    size,
    split,
    when,
)

from wristflow.functions.values import finite_sql, quoted
from wristflow.operators.ordering import number_rows
from wristflow.operators.profiling import value_counts
from wristflow.operators.sizing import collect_bounded
from wristflow.schema import CATEGORIES, MEASUREMENTS

# Vocabularies become part of a model that every task holds in memory.
MAX_VOCABULARY_VALUES = 100_000

Vocabularies = dict[str, list[str]]

_WHITE_SPACE = " \t\n\x0b\f\r"


def _count_non_null_values(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_counts(samples, columns).filter("category_value IS NOT NULL")


def build_vocabulary_table(
    samples: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each column's distinct non-null values with their count ``n`` and ``category_index``.

    Indexes start at 0 for the most frequent value, with ties broken by code point. The table has no
    size limit, so it supports high-cardinality columns such as free text.
    """
    order = [desc("n"), "category_value"]
    ranked = number_rows(
        _count_non_null_values(samples, columns), ["column_name"], order, "rank"
    )
    return ranked.selectExpr(
        "column_name", "category_value", "int(rank - 1) AS category_index", "n"
    )


def collect_value_counts(counts: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the value counts for ``columns`` to the driver, enforcing the vocabulary size limit."""
    return collect_bounded(
        counts, MAX_VOCABULARY_VALUES, f"values in {', '.join(columns)}"
    )


def collect_value_counters(
    counts: Sequence[Row], columns: Sequence[str]
) -> dict[str, Counter]:
    """Build a ``Counter`` of non-null values for each column."""
    non_null = [row for row in counts if row.category_value is not None]
    return {
        name: Counter(
            {row.category_value: row.n for row in non_null if row.column_name == name}
        )
        for name in columns
    }


def sort_by_frequency(counts: Counter) -> list[str]:
    """Sort values by descending frequency, breaking ties by code point."""
    return sorted(counts, key=lambda value: (-counts[value], value))


def load_vocabularies(
    table: DataFrame, columns: Sequence[str] = CATEGORIES
) -> Vocabularies:
    """Load each column's values, in index order, from the output of ``build_vocabulary_table``."""
    filtered = table.filter(col("column_name").isin(*columns))
    counts = collect_value_counters(collect_value_counts(filtered, columns), columns)
    return {name: sort_by_frequency(counts[name]) for name in columns}


def fit_vocabularies(
    samples: DataFrame, columns: Sequence[str] = CATEGORIES
) -> Vocabularies:
    """Return the same lists as ``load_vocabularies`` without building a vocabulary table first."""
    return load_vocabularies(_count_non_null_values(samples, columns), columns)


def index_categories(
    samples: DataFrame, vocabularies: Vocabularies, handle_invalid: str = "error"
) -> DataFrame:
    """Add ``<column>_indexed`` for each vocabulary.

    A null or unseen value fails the job by default. With ``"keep"`` its index is the vocabulary
    size, and with ``"skip"`` its row is dropped.
    """
    for name, values in vocabularies.items():
        indexer = StringIndexerModel.from_labels(
            values, name, f"{name}_indexed", handle_invalid
        )
        samples = indexer.transform(samples)
    return samples


def index_by_table(
    samples: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str] = CATEGORIES,
    handle_invalid: str = "error",
) -> DataFrame:
    """Like ``index_categories``, but join against a saved vocabulary table of any size."""
    if handle_invalid not in ("error", "keep", "skip"):
        raise ValueError(f"Unknown way {handle_invalid!r} to handle invalid categories")
    vocab_sizes = Counter(dict(vocabulary.groupBy("column_name").count().collect()))
    for name in columns:
        column_vocab = vocabulary.filter(col("column_name") == name)
        lookup = column_vocab.select(
            col("category_value").alias(name), "category_index"
        )
        error_expr = raise_error(
            format_string(f"NULL or unseen value in {name}: %s", name)
        )
        fallback = error_expr if handle_invalid == "error" else lit(vocab_sizes[name])
        index = (
            coalesce("category_index", fallback).cast("double").alias(f"{name}_indexed")
        )
        joined = samples.join(
            lookup, name, "inner" if handle_invalid == "skip" else "left"
        )
        samples = joined.select(*samples.columns, index)
    return samples


def one_hot_encode_sparse(samples: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add ``<column>_vector``, a sparse MLlib vector with one slot per value (minimum size 1)."""
    encoded = index_categories(samples, vocabularies, "keep")
    for name, values in vocabularies.items():
        # OneHotEncoder rejects empty strings as attribute names, so pass only the category count.
        # It drops the last slot, which is reserved for unseen values.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(1, len(values)) + 1}}
        encoded = encoded.withMetadata(f"{name}_indexed", metadata)
        encoder = OneHotEncoder(inputCol=f"{name}_indexed", outputCol=f"{name}_vector")
        encoded = encoder.fit(encoded).transform(encoded).drop(f"{name}_indexed")
    return encoded


def one_hot_encode(
    samples: DataFrame, vocabularies: Vocabularies, drop_last: bool = True
) -> DataFrame:
    """Add ``<column>_vector``, an array with one indicator per vocabulary value.

    With ``drop_last`` the rarest value has no indicator. Null and unseen values give all zeros.
    """
    sizes = {
        f"{name}_vector": len(values) - drop_last
        for name, values in vocabularies.items()
    }
    return one_hot_encode_sparse(samples, vocabularies).withColumns(
        {
            name: F.slice(vector_to_array(col(name)), 1, max(0, n))
            for name, n in sizes.items()
        }
    )


def assemble_features(
    samples: DataFrame, columns: Sequence[str], handle_invalid: str = "error"
) -> DataFrame:
    """Assemble the given numeric and vector columns into a ``features`` MLlib vector."""
    assembler = VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=handle_invalid
    )
    return assembler.transform(samples)


def index_slots(
    samples: DataFrame, columns: Sequence[str] = MEASUREMENTS, max_categories: int = 20
) -> DataFrame:
    """Replace ``columns`` with a ``features`` array, indexing low-cardinality slots as categories.

    Slots with at most ``max_categories`` distinct values are listed in ``categorical_slots`` and
    indexed with 0 first, then in ascending order. Samples with a missing measurement are dropped.
    """
    other_cols = [name for name in samples.columns if name not in columns]
    # Adding zero normalizes -0.0 to 0.0; the indexer would otherwise treat them as distinct.
    finite_exprs = (f"{finite_sql(name)} + 0D AS {quoted(name)}" for name in columns)
    complete_samples = samples.selectExpr(
        *map(quoted, other_cols), *finite_exprs
    ).dropna(subset=list(columns))
    vectors = assemble_features(complete_samples, columns).withColumnRenamed(
        "features", "raw"
    )
    slots = []
    if vectors.isEmpty():
        indexed = vectors.withColumnRenamed("raw", "indexed")
    else:
        indexer = VectorIndexer(
            maxCategories=max_categories, inputCol="raw", outputCol="indexed"
        )
        model = indexer.fit(vectors)
        indexed = model.transform(vectors)
        slots = sorted(model.categoryMaps)
    return indexed.select(
        *other_cols,
        vector_to_array(col("indexed")).alias("features"),
        lit(slots).cast("array<int>").alias("categorical_slots"),
    )


def tokenize(samples: DataFrame, column: str) -> DataFrame:
    """Lowercase a non-null text column and split it into ``tokens`` on each whitespace character.

    Empty tokens are kept unless they are trailing. ``n_tokens`` holds the token count.
    """
    # The UNICODE collation applies Unicode case mapping regardless of the JVM locale.
    lowered = collate(lower(collate(column, "UNICODE")), "UTF8_BINARY")
    trimmed = rtrim(lowered, lit(_WHITE_SPACE))
    is_blank = (trimmed == "") & (col(column) != "")
    tokens = when(is_blank, array()).otherwise(split(trimmed, f"[{_WHITE_SPACE}]"))
    return samples.withColumn("tokens", tokens).withColumn("n_tokens", size("tokens"))
