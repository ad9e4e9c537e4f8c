"""Contingency tables: sufficient statistics for linear methods on one-hot encoded features.

The number of co-occurring value pairs can grow with the product of the vocabulary sizes, so the
pairs stay on the executors. Iterative solvers hold only vectors with one entry per category value
on the driver and use Spark to multiply them by the tables.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotclock.fields import CATEGORIES
from lotclock.operators.bounded import broadcast_if_small
from lotclock.operators.ranking import add_row_numbers
from lotclock.operators.reshape import explode_entries
from lotclock.storage.scratch import cached, checkpoint

CATEGORY_KEYS = ["category_name", "category_value"]
OTHER_CATEGORY_KEYS = ["other_name", "other_value"]


@dataclass(frozen=True)
class CrossTabs:
    """Category values, indexed by ``place``, and their pairwise co-occurrence counts.

    ``values`` holds their names and totals. ``totals`` is a driver-side copy of its numeric
    columns, sorted by ``place``.
    """

    values: DataFrame
    totals: pd.DataFrame
    pairs: DataFrame

    def sum_over_others(
        self, amounts: np.ndarray, category: str | None = None
    ) -> np.ndarray:
        """Multiply the co-occurrence matrix, excluding its diagonal, by ``amounts``.

        ``amounts`` has one row per category value and any number of columns. If ``category`` is
        set, the result rows for all other categories are zero.
        """
        pairs = (
            self.pairs.where(col("category_name") == category)
            if category
            else self.pairs
        )
        amounts_bc = pairs.sparkSession.sparkContext.broadcast(amounts)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_idx, col_idx, n_records = (
                    column.to_numpy() for column in batch.columns
                )
                offsets = np.flatnonzero(np.diff(row_idx, prepend=-1))
                sums = np.add.reduceat(
                    n_records[:, None] * amounts_bc.value[col_idx], offsets
                )
                yield pa.record_batch([row_idx[offsets], list(sums)], ["place", "sums"])

        partials = (
            pairs.select("own", "other", "n_records")
            .mapInArrow(compute_partial_sums, "place long, sums array<double>")
            .toArrow()
        )
        amounts_bc.destroy()
        result = np.zeros_like(amounts)
        sums = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, amounts.shape[1])
        )
        np.add.at(result, partials["place"].to_numpy(), sums)
        return result


@contextmanager
def cross_tabs(
    listings: DataFrame, amounts: Sequence[str], with_empty: bool = True
) -> Iterator[CrossTabs]:
    """Build contingency tables, with ``n_records`` and the summed ``amounts`` per category value.

    Empty strings are excluded if ``with_empty`` is False. The pair counts stay cached until the
    context exits.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_records", *amounts)]
    with_count = listings.withColumn("n_records", lit(1))
    combinations = checkpoint(with_count.groupBy(*CATEGORIES).agg(*sum_exprs))

    value_entries = explode_entries(
        {"category_no": i, "category_name": name, "category_value": col(name)}
        for i, name in enumerate(CATEGORIES)
    )
    values = combinations.select(value_entries, "n_records", *amounts)
    if not with_empty:
        values = values.where("category_value != ''")
    values = checkpoint(
        add_row_numbers(
            values.groupBy("category_no", *CATEGORY_KEYS).agg(*sum_exprs),
            [],
            CATEGORY_KEYS,
        )
    )
    totals = (
        values.select("place", "category_no", "n_records", *amounts)
        .toArrow()
        .sort_by("place")
    )

    pair_entries = explode_entries(
        dict(
            zip(
                [*CATEGORY_KEYS, *OTHER_CATEGORY_KEYS],
                (name, col(name), other, col(other)),
            )
        )
        for name, other in permutations(CATEGORIES, 2)
    )
    index_lookup = broadcast_if_small(values.select(*CATEGORY_KEYS, "place"))
    # Each value has at most one pair per other value. Co-locate its pairs to sum them together.
    pairs = (
        combinations.select(pair_entries, "n_records")
        .join(index_lookup.toDF(*CATEGORY_KEYS, "own"), CATEGORY_KEYS)
        .join(index_lookup.toDF(*OTHER_CATEGORY_KEYS, "other"), OTHER_CATEGORY_KEYS)
        .groupBy("category_name", "own", "other")
        .agg(F.sum("n_records").alias("n_records"))
        .hint("rebalance", "own")
        .sortWithinPartitions("own", "other")
    )
    with cached(checkpoint(pairs)) as cached_pairs:
        yield CrossTabs(values, totals.to_pandas(), cached_pairs)
