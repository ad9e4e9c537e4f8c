"""Hash-based train/test split.

A vehicle's assignment depends only on its ID, so the split is deterministic across runs and
partitionings, requires no shuffle, and never puts the same vehicle in both sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    conv,
    explode,
    lit,
    md5,
    sequence,
    substring,
    when,
    xxhash64,
)

from lotclock.errors import InputError

SEED = 42
TRAIN_PERCENT = 70
Key = Column | str


def bucket(seed: int = SEED, key: Key = "vehicle_id") -> Column:
    """Return a hash bucket from 0 to 99: the first 32 bits of the seeded key's MD5, modulo 100."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_train_vehicle() -> Column:
    """Return whether the vehicle is in the training split."""
    return bucket() < TRAIN_PERCENT


def side(
    train_percent: int = TRAIN_PERCENT, seed: int = SEED, key: Key = "vehicle_id"
) -> Column:
    """Return ``'train'`` or ``'test'``. A unique ``key``, such as ``line_id``, splits by row."""
    return when(bucket(seed, key) < train_percent, "train").otherwise("test")


@dataclass(frozen=True)
class SplitConfig:
    """Train/test split settings. The sampling ``unit`` is either 'vehicle' or 'record'.

    Splitting by record can leak a vehicle into both sets, which overstates model performance.
    """

    unit: str = "vehicle"
    train_percent: int = TRAIN_PERCENT
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.unit not in ("vehicle", "record") or not 0 < self.train_percent <= 100:
            raise InputError(
                "split by 'vehicle' or 'record', and train on 1 to 100 percent"
            )

    def assign(self, sales: DataFrame) -> DataFrame:
        """Add the train/test assignment as ``side``. The result is independent of partitioning."""
        df, key = sales, "vehicle_id"
        if self.unit == "record" and "line_id" in sales.columns:
            key = "line_id"
        elif self.unit == "record":
            # Rows read from files have no ID, so number duplicates to assign them independently.
            copy_no = explode(sequence(lit(1), "count"))
            df = sales.groupBy(*sales.columns).count().withColumn("copy_no", copy_no)
            key = xxhash64(*sales.columns, "copy_no")
        return df.select(
            *sales.columns, side(self.train_percent, self.seed, key).alias("side")
        )
