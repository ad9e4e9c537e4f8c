"""Serializers and parsers for the three line-based prediction export formats.

Serializers take forecasts with ``vehicle_id``, ``predicted_days`` and ``predicted_date``, and
return the ``by`` columns plus a ``line`` column. Their output is deterministic.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from lotclock.errors import ExportError

KEY_PREFIX = "veh::"
_SEPARATORS = r"[\t\n\r]"

# Maps each output field of a document entry to its source column, in output order.
ENTRY_FIELDS = {
    "vehicle_id": "vehicle_id",
    "predicted_days": "predicted_days",
    "predicted_date": "predicted_date",
}
UPPER_CASE_ENTRY_FIELDS = {
    "VEHICLE_ID": "vehicle_id",
    "PRED_DAYS": "predicted_days",
    "PREDICTED_DATE": "predicted_date",
}
LABELLED_ENTRY_FIELDS = {
    "vehicle_id": "vehicle_id",
    "days_infer": "days",
    "predicted_days": "predicted_days",
    "predicted_date": "predicted_date",
}

# Each line is a single JVM string, limited to just under 2 GiB (about 25 million entries).
MAX_LINE_BYTES = 2_000_000_000


def collect_predictions(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    entry: Mapping[str, str] = ENTRY_FIELDS,
) -> DataFrame:
    """Collect each vehicle's distinct forecasts and ``copies`` into a sorted ``forecasts`` array.

    Duplicates are counted before the shuffle, which keeps rows small even for hot vehicle ids.
    """
    keys = [*by, "vehicle_id"]
    value_cols = [column for column in entry.values() if column != "vehicle_id"]
    return (
        forecasts.groupBy(*keys, *value_cols)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*value_cols, "copies"))).alias("forecasts"))
    )


def _render_line(line_prefix: Column, entry: Mapping[str, str]) -> Column:
    """Concatenate ``line_prefix``, the ``collect_predictions`` entries and the closing brackets.

    Each distinct entry is serialized once, then repeated ``copies`` times.
    """

    def serialize_entry(forecast: Column) -> Column:
        values = (col(c) if c == "vehicle_id" else forecast[c] for c in entry.values())
        text = _to_json(
            *(value.cast("string").alias(name) for name, value in zip(entry, values))
        )
        return struct(text.alias("text"), forecast["copies"].alias("copies"))

    def repeat_entry(item: Column) -> Column:
        repeats = repeat(
            concat(item["text"], lit(",")), (item["copies"] - 1).cast("int")
        )
        return concat(repeats, item["text"])

    def add_size(acc: Column, item: Column) -> Column:
        return acc + (octet_length(item["text"]) + 1) * item["copies"]

    def concat_entries(items: Column) -> Column:
        is_too_long = aggregate(items, lit(0).cast("bigint"), add_size) > MAX_LINE_BYTES
        error_message = concat(
            lit("too many forecasts for one line: vehicle "), "vehicle_id"
        )
        line = concat(
            line_prefix, concat_ws(",", transform(items, repeat_entry)), lit("]}")
        )
        return when(is_too_long, raise_error(error_message)).otherwise(line)

    # Wrap the entries in a single-element array so they aren't re-serialized for each reference.
    return transform(array(transform("forecasts", serialize_entry)), concat_entries)[
        0
    ].alias("line")


def to_document_lines(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    entry: Mapping[str, str] = ENTRY_FIELDS,
) -> DataFrame:
    """Build one JSON document per vehicle: ``{"vehicle_id":...,"prediction":[...]}``."""
    line_prefix = regexp_replace(_to_json("vehicle_id"), r"\}\z", ',"prediction":[')
    return collect_predictions(forecasts, by, entry).select(
        *by, _render_line(line_prefix, entry)
    )


def is_valid_key_id() -> Column:
    """Return whether ``vehicle_id`` is safe to write unescaped in a key/value line."""
    return ~col("vehicle_id").rlike(_SEPARATORS)


def to_key_value_lines(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    entry: Mapping[str, str] = ENTRY_FIELDS,
    prefix: str = KEY_PREFIX,
    ordered: bool = False,
) -> DataFrame:
    """Build one document store line per vehicle: a quoted key, a tab and ``{"prediction":[...]}``.

    Ids containing a tab or line break are dropped because they would corrupt the file. With
    ``ordered``, the output files are sorted by ascending id when read in file name order.
    """
    if re.search(_SEPARATORS, prefix):
        raise ExportError(f"the key prefix {prefix!r} holds a tab or a line break")
    vehicles = collect_predictions(forecasts.filter(is_valid_key_id()), by, entry)
    if ordered:
        vehicles = vehicles.orderBy(*by, "vehicle_id")
    line_prefix = concat(lit(f'"{prefix}'), "vehicle_id", lit('"\t{"prediction":['))
    return vehicles.select(*by, _render_line(line_prefix, entry))


def to_flat_lines(
    forecasts: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Build one flat JSON line per forecast with its ``run_date``, appending ``extra`` columns."""
    line = _to_json(
        "vehicle_id",
        col("run_date").alias("current_date"),
        col("predicted_days").alias("pred_days"),
        "predicted_date",
        *extra,
    )
    return forecasts.select(*by, line.alias("line"))


def parse_documents(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add each document's ``vehicle_id`` and ``n_predictions`` without parsing its entries."""
    first_id = regexp_extract(column, r'\{"vehicle_id":"(?:[^"\\]|\\.)*+"', 0)
    # Quotes inside values are escaped, so '{"' followed by a letter always starts an object.
    n_objects = regexp_count(column, lit(r'\{"[A-Za-z]'))
    vehicle_id = from_json(concat(first_id, lit("}")), "vehicle_id string").vehicle_id
    return lines.withColumns(
        {"vehicle_id": vehicle_id, "n_predictions": n_objects.cast("bigint") - 1}
    )


def split_key_values(lines: DataFrame) -> DataFrame:
    """Split each key/value line into ``doc_key`` and ``doc_json`` columns."""
    parts = {"doc_key": 1, "doc_json": -1}
    return lines.withColumns(
        {name: substring_index("line", "\t", i) for name, i in parts.items()}
    )


def parse_flat_lines(lines: DataFrame) -> DataFrame:
    """Parse flat JSON lines into columns, renaming ``current_date`` to ``scored_on``."""
    schema = """
        vehicle_id string, `current_date` date, pred_days int, predicted_date date, line_id bigint
    """
    parsed = lines.select("*", inline(array(from_json("line", schema))))
    return parsed.withColumnRenamed("current_date", "scored_on")


def _to_json(*fields: str | Column) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "true"})
