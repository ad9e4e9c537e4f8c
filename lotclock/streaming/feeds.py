"""Streaming feed readers. The header is resolved before the first micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, isnull

from lotclock.errors import InputError
from lotclock.operators.bounded import create_local_df
from lotclock.sources.feeds import Feed, FeedLayout
from lotclock.storage import files
from lotclock.warehouse import Warehouse

_MISSING_HEADER_MESSAGE = "the header of {} has not landed yet, so it has to be given"


def read_record_stream(
    warehouse: Warehouse,
    layout: FeedLayout,
    state_path: str,
    header: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed's parsed records for the job whose state is stored in ``state_path``.

    The first run persists ``header`` there, so later runs may omit it but cannot change it.
    The first run may omit it only if the table's header line has clearly already arrived.
    """
    table = f"{layout.name}_feed"
    metadata_path = f"{state_path}/{layout.name}_header.json"
    metadata = files.read_json(warehouse.spark, metadata_path)
    if metadata and metadata["given"] and header is None:
        header = metadata["header"]
    is_explicit = header is not None
    lines = warehouse.stream(table, files_per_batch)
    if not is_explicit:
        header = _read_first_line(warehouse, table, layout)
    if header is None:
        # No data yet. Fail if a line arrives during this run, since it could be the header.
        lines = lines.filter(
            isnull(
                assert_true(isnull("line_id"), _MISSING_HEADER_MESSAGE.format(table))
            )
        )
    elif metadata is None:
        files.write_json(
            warehouse.spark, metadata_path, {"header": header, "given": is_explicit}
        )
    elif metadata["header"] != header:
        raise InputError(
            f"the job at {state_path} has read {table} under another header"
        )
    return Feed(lines, layout, header).records()


def _read_first_line(
    warehouse: Warehouse, table: str, layout: FeedLayout
) -> str | None:
    """Return the line with the lowest ``line_id``.

    Raise if it parses as a listing and the table is a folder, where the header may still arrive.
    """
    first_line = Feed.from_archive(warehouse.table(table), layout).header
    if files.is_folder(warehouse.spark, warehouse.path(table)):
        feed = Feed(
            create_local_df(warehouse.spark, [[first_line]], "line string"),
            layout,
            None,
        )
        if not feed.records().filter("days IS NOT NULL").isEmpty():
            raise InputError(_MISSING_HEADER_MESSAGE.format(table))
    return first_line
