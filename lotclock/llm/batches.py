"""Run NumPy code over text columns in Spark tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

import lotclock
from lotclock.llm.arrays import counts_to_offsets, run_start_mask
from lotclock.llm.documents import text_or_empty

SLICE_BYTES = 2**21
# Per-row overhead added to the text size, since most results have a fixed-size component.
ROW_BYTES = 256

# Serialize the code with each task so the executors don't need this library installed.
cloudpickle.register_pickle_by_value(lotclock)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices. Only a slice's last row can push it over ``SLICE_BYTES``."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    bounds = np.flatnonzero(run_start_mask(starts // SLICE_BYTES)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*bounds, len(texts)]))


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` per slice in an Arrow UDF. Null texts become empty."""

    def compute_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows], *(column[rows] for column in columns))
                for rows in slices(texts)
            ]
        )

    return arrow_udf(compute_batch, return_type)(text_or_empty(text), *extra_cols)
