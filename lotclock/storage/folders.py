"""Idempotent overwrites of output folders and partitions."""

import logging
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotclock.errors import ExportError
from lotclock.storage import files

logger = logging.getLogger(__name__)

# Match Spark's partition naming: percent-encode these characters and use the default partition
# name for empty strings.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output path equals, contains or is nested under an input or another output."""
    seen_paths = [files.qualify_path(spark, path).rstrip("/") + "/" for path in inputs]
    for path in outputs:
        folder = files.qualify_path(spark, path).rstrip("/") + "/"
        for other in seen_paths:
            if folder.startswith(other) or other.startswith(folder):
                raise ExportError(f"output {folder} overlaps {other}")
        seen_paths.append(folder)


def _check_existing_output(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains previous output. Raise if it contains anything else."""
    names = files.list_names(spark, path)
    for name in names:
        if not name.startswith(("part-", "_", ".")):
            raise ExportError(
                f"{path} holds {name!r}, so it isn't the output of an earlier run"
            )
    return bool(names)


def overwrite_folder(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing any previous output.

    Replacement files are staged in a sibling folder, so a failed write leaves the output intact. On
    success they are swapped in, and the old files are kept in a ``_replaced-`` folder for rollback.
    """
    spark = df.sparkSession
    writer = df.write.mode("append").format(file_format)
    if _check_existing_output(spark, path):
        parent_path = files.parent(spark, path)
        staging_path = files.make_temporary_folder(spark, parent_path, "_draft")
        writer.save(staging_path)
        backup_path = f"{parent_path}/_replaced-{uuid.uuid4().hex}"
        files.atomic_replace(spark, path, backup_path)
        files.atomic_replace(spark, staging_path, path)
        logger.info("the earlier content of %s is now in %s", path, backup_path)
    else:
        writer.save(path)
    logger.info("wrote %s", path)


def partition_path(path: str, keys: Sequence[str], values: Sequence[object]) -> str:
    """Build the Hive-style partition path under ``path`` for the given keys and values."""
    names = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        for value in values
    )
    return "/".join(
        [
            path,
            *(
                f"{key}={name or _HIVE_DEFAULT_PARTITION}"
                for key, name in zip(keys, names)
            ),
        ]
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    target_partitions: Iterable[Sequence[object]],
    file_format: str = "parquet",
) -> None:
    """Overwrite partitions in a single job, leaving unrelated partitions untouched.

    ``target_partitions`` lists the partition values this run must replace. Dynamic partition
    overwrite only replaces partitions present in ``df``, so targets with no rows are emptied here.
    """
    spark = df.sparkSession

    def list_data_files(folder: str) -> set[str]:
        return {
            name for name in files.list_names(spark, folder) if name.startswith("part-")
        }

    previous_files = {}
    if files.list_names(spark, path):
        folders = (partition_path(path, keys, values) for values in target_partitions)
        previous_files = {folder: list_data_files(folder) for folder in folders}

    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).format(file_format).save(path)

    for folder, names in previous_files.items():
        if names & list_data_files(folder) and _check_existing_output(spark, folder):
            df.drop(*keys).limit(0).write.mode("overwrite").format(file_format).save(
                folder
            )
