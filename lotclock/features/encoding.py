"""Sparse feature vectors: one-hot encoded categories followed by unscaled numeric features.

A category with k values uses k - 1 vector slots. Its least frequent value is encoded as all zeros,
as are empty and unseen values. :func:`assemble_features` returns plain array columns and supports
vocabularies of any size. :class:`VectorEncoder` produces the equivalent MLlib vectors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    when,
)

from lotclock.features.vocabulary import (
    count_values,
    index_categories,
    load_vocabularies,
)
from lotclock.fields import CATEGORIES, DAILY_MEASURES, MEASURES
from lotclock.functions.holdout import side
from lotclock.operators.bounded import (
    collect_bounded,
    broadcast_by_size,
    estimate_size_bytes,
)
from lotclock.storage.scratch import checkpoint
from lotclock.warehouse import Warehouse

# MLlib holds metadata for every vector slot in a single process, which limits the vector size.
MAX_VECTOR_SIZE = 1_000_000


def assemble_features(
    listings: DataFrame,
    vocabularies: DataFrame,
    numeric_cols: Sequence[str] = MEASURES,
    refuse_unseen: bool = False,
) -> DataFrame:
    """Add ``vector_size``, the non-zero ``slots``, their ``slot_values`` and ``n_unseen``.

    If ``refuse_unseen`` is True, the job fails on the first out-of-vocabulary value.
    """
    vocab_df = checkpoint(vocabularies)
    sizes = vocab_df.groupBy("category_name").agg(
        struct(F.count("*"), estimate_size_bytes(vocab_df))
    )
    sizes = dict(collect_bounded(sizes, len(CATEGORIES), "categories"))
    n_values, n_bytes = zip(*(sizes.get(name, (0, 0)) for name in CATEGORIES))
    widths = [max(count - 1, 0) for count in n_values]
    *offsets, numeric_offset = accumulate(widths, initial=0)

    indexed = listings
    slots = []
    values = []
    unseen_flags = []
    for name, offset, width, size_bytes in zip(CATEGORIES, offsets, widths, n_bytes):
        vocabulary = vocab_df.filter(col("category_name") == name).select(
            col("category_value").alias(name),
            col("value_index").alias(f"_{name}_index"),
        )
        indexed = indexed.join(broadcast_by_size(vocabulary, size_bytes), name, "left")
        index = col(f"_{name}_index")
        slots.append(when(index < width, offset + index).otherwise(-1))
        values.append(when(index < width, 1.0).otherwise(0.0))
        on_unseen = (
            raise_error(concat(lit(f"unseen {name}: "), name)) if refuse_unseen else 1
        )
        unseen_flags.append(
            when(index.isNull() & (col(name) != ""), on_unseen).otherwise(0)
        )
    for slot, name in enumerate(numeric_cols, start=numeric_offset):
        slots.append(when(col(name) != 0, slot).otherwise(-1))
        values.append(coalesce(name, lit(0.0)))

    if refuse_unseen:
        indexed = indexed.filter(sum(unseen_flags) == 0)
    return indexed.select(
        *listings.columns,
        lit(numeric_offset + len(numeric_cols)).alias("vector_size"),
        array_remove(array(*slots), -1).alias("slots"),
        array_remove(array(*values), 0.0).alias("slot_values"),
        sum(unseen_flags).alias("n_unseen"),
    )


@dataclass(frozen=True)
class VectorEncoder:
    """Builds MLlib vectors. ``vocabularies`` lists each category's values, most frequent first."""

    vocabularies: Mapping[str, Sequence[str]]
    measures: tuple[str, ...]
    drop_last: bool = True

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], drop_last: bool = True
    ) -> Self:
        """Fit vocabularies for all categorical columns in ``features`` in a single pass."""
        vocabularies = {name: [] for name in features if name in CATEGORIES}
        if vocabularies:
            counts = count_values(train, categories=list(vocabularies))
            rows = collect_bounded(counts, MAX_VECTOR_SIZE, "category values")
            for name, value, _ in sorted(
                rows, key=lambda r: (-r.n_records, r.category_value)
            ):
                vocabularies[name].append(value)
        return cls(
            vocabularies,
            tuple(name for name in features if name in MEASURES),
            drop_last,
        )

    @cached_property
    def slots(self) -> list[tuple[str, str | None]]:
        """The (feature name, category value) of each slot; numeric features have a None value."""
        one_hot = [
            (name, value) for name, values in self.blocks.items() for value in values
        ]
        return [*one_hot, *((name, None) for name in self.measures)]

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        index_cols = [f"_{name}_index" for name in self.blocks]
        one_hot_cols = [f"_{name}_block" for name in self.blocks]
        df = listings
        for (name, values), index_col in zip(self.blocks.items(), index_cols):
            # Values without a slot map to an extra trailing index, which OneHotEncoder drops.
            df = StringIndexerModel.from_labels(
                values, name, index_col, "keep"
            ).transform(df)
        if one_hot_cols:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.measures], outputCol="features"
        )
        return assembler.transform(df).select(*listings.columns, "features")

    @cached_property
    def blocks(self) -> dict[str, Sequence[str]]:
        """The values assigned a one-hot slot, by category. Categories with none are omitted."""
        end = -1 if self.drop_last else None
        return {
            name: values[:end]
            for name, values in self.vocabularies.items()
            if values[:end]
        }


def assemble_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all eligible sales as feature vectors, fitting vocabularies on training data only."""
    warehouse = Warehouse(spark, data_dir)
    encoded = assemble_features(
        warehouse.sales(), index_categories(warehouse.train_sales())
    )
    return encoded.select(
        "line_id", side().alias("side"), "days", "vector_size", "slots", "slot_values"
    )


def assemble_scoring_features(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode the daily feed as feature vectors, using the same slot indices as in training.

    Vocabularies are loaded from ``vocabulary_path`` if set, otherwise fitted on the training split.
    """
    warehouse = Warehouse(spark, data_dir)
    if vocabulary_path:
        vocabularies = load_vocabularies(spark, vocabulary_path)
    else:
        vocabularies = index_categories(warehouse.train_sales())
    encoded = assemble_features(
        warehouse.daily_listings(), vocabularies, DAILY_MEASURES
    )
    return encoded.select(
        "line_id", "vehicle_id", "vector_size", "slots", "slot_values", "n_unseen"
    )
