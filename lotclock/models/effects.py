"""Additive effects of market, make, model, year and trim on days on sale, all else being equal.

Effects are estimated by backfitting: for each categorical feature in turn, every value gets the
shrunken mean of its partial residuals. This needs only the features' contingency tables, so the
sales are read once regardless of the number of iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotclock.features.cross_tabs import CATEGORY_KEYS, cross_tabs
from lotclock.fields import CATEGORIES
from lotclock.warehouse import Warehouse


def fit_category_effects(
    sales: DataFrame, n_iter: int = 10, shrinkage: float = 10
) -> DataFrame:
    """Fit each category value's effect. ``shrinkage`` is a pseudo-count of zero-effect sales."""
    with cross_tabs(sales, ["days"]) as tables:
        totals = tables.totals
        centered_days = (
            totals.days - totals.n_records * totals.days.sum() / totals.n_records.sum()
        )
        effects = np.zeros(len(totals))
        for category_idx, name in list(enumerate(CATEGORIES)) * n_iter:
            other_effects = tables.sum_over_others(effects[:, None], name)[:, 0]
            updated = (centered_days - other_effects) / (totals.n_records + shrinkage)
            effects = np.where(totals.category_no == category_idx, updated, effects)
    effects_table = pa.table({"place": totals.place, "effect_days": effects})
    effects_df = tables.values.join(
        sales.sparkSession.createDataFrame(effects_table), "place"
    )
    return effects_df.select(*CATEGORY_KEYS, "n_records", "effect_days")


def category_effects_on_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category value's effect on days on sale from the training split."""
    return fit_category_effects(Warehouse(spark, data_dir).train_sales())
