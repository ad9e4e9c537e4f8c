from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from lotclock.errors import ExportError, InputError
from lotclock.operators.bounded import create_local_df
from lotclock.storage import files
from lotclock.storage.folders import (
    partition_path,
    overwrite_folder,
    overwrite_partitions,
    require_disjoint_paths,
)
from lotclock.storage.scratch import Workspace, get_checkpoint_dir, materialize
from lotclock.storage.tables import AppendTable, KeyedTable, SnapshotTable
from tests.support import (
    SimulatedCrash,
    executed_plan,
    stopped_at,
    write_text,
    read_output_lines,
)

MONDAY = date(2017, 6, 5)
TUESDAY = date(2017, 6, 6)
SCHEMA = "id bigint, day date"


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_uses_cluster_config():
    session = cluster_session("hdfs:///checkpoints")
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session(None))


def test_write_json_overwrites_existing_file(spark, tmp_path):
    path = f"{tmp_path}/new folder/notes.json"
    assert files.read_json(spark, path) is None
    files.write_json(spark, path, {"text": "a longer first content"})
    files.write_json(spark, path, {"text": "é😀"})
    assert files.read_json(spark, path) == {"text": "é😀"}


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    write_text(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(ExportError, match="notes.txt"):
        overwrite_folder(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    def write(expr: str) -> None:
        overwrite_folder(
            spark.range(0, 4, 1, 2).selectExpr(expr), str(tmp_path / "out"), "text"
        )

    write("'first'")
    with pytest.raises(SparkRuntimeException, match="task failed"):
        write("if(id < 3, 'second', raise_error('task failed'))")
    assert read_output_lines(tmp_path / "out") == ["first"] * 4
    write("'third'")
    assert read_output_lines(tmp_path / "out") == ["third"] * 4


def test_workspace_cleans_up_only_its_own_tables(spark, tmp_path):
    with Workspace() as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = materialize(intermediate_df.filter("id > 0"))
    assert ids(result_df) == [1, 2]
    assert not any(files.exists(spark, file) for file in intermediate_df.inputFiles())
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize(
    "output", ["/data/feed", "file:/data/feed/", "/data", "/data/feed/out"]
)
def test_outputs_must_not_overlap_inputs(spark, output):
    require_disjoint_paths(spark, ["/data/feed"], ["/data/feed-scored"])
    with pytest.raises(ExportError, match="overlaps"):
        require_disjoint_paths(spark, ["/data/feed"], [output])


def test_overwrite_replaces_or_clears_only_target_partitions(spark, tmp_path):
    cleared_partitions = ["", "a/b=c%", "x: [y]*?", "two words"]

    def write(rows, target_partitions):
        df = create_local_df(spark, rows, "name string, line string")
        overwrite_partitions(
            df, str(tmp_path), ["name"], zip(target_partitions), "text"
        )

    write([(name, "old") for name in ["replaced", "other", *cleared_partitions]], [])
    write([("replaced", "new")], ["replaced", *cleared_partitions])

    def read_partition(name):
        return read_output_lines(partition_path(str(tmp_path), ["name"], [name]))

    assert (read_partition("replaced"), read_partition("other")) == (["new"], ["old"])
    assert read_output_lines(tmp_path) == ["new", "old"]


def test_uncommitted_snapshot_is_invisible_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    table.publish(spark.range(2))
    old_snapshot_df = table.read()

    with stopped_at(files, "write_json"), pytest.raises(SimulatedCrash):
        table.publish(spark.range(100))
    assert ids(table.read()) == [0, 1]

    table.publish(spark.range(5, 7))
    assert (ids(table.read()), ids(old_snapshot_df)) == ([5, 6], [0, 1])


def test_merge_commits_rows_and_metadata_atomically(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    assert (ids(table.read()), table.notes()) == ([], {})
    table.merge(spark.range(2), step=1)

    with stopped_at(files, "write_json"), pytest.raises(SimulatedCrash):
        table.merge(spark.range(100), step=2)
    assert (ids(table.read()), table.notes()) == ([0, 1], {"step": 1})

    table.merge(spark.range(1, 4), step=2)
    assert (ids(table.read()), table.notes()) == ([0, 1, 2, 3], {"step": 2})


def test_large_table_is_compacted_only_when_deltas_exceed_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    layers = []
    for start, end in [
        (0, 10_000),
        (5, 7),
        (9_999, 10_001),
        (0, 20_000),
        (20_000, 20_001),
    ]:
        table.merge(spark.range(start, end))
        layers.append(table.layers())
    assert layers == [[1], [1, 2], [1, 2, 3], [1, 2, 3, 4], [5]]
    assert ids(table.read()) == list(range(20_001))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    second_batch_df = create_local_df(spark, [(2, MONDAY), (3, TUESDAY)], SCHEMA)
    table.append(create_local_df(spark, [(1, MONDAY)], SCHEMA), 0)

    with stopped_at(files, "write_json"), pytest.raises(SimulatedCrash):
        table.append(second_batch_df, 1)
    assert ids(table.read()) == [1]

    table.append(second_batch_df, 1)
    table.append(second_batch_df, 1)
    assert ids(table.read()) == [1, 2, 3]
    assert ids(table.read_before(2, [MONDAY])) == [1, 2]
    assert table.dates_of(1) == [MONDAY, TUESDAY]


def test_append_new_deduplicates_within_date_partition(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    batches = [[(1, MONDAY), (1, MONDAY)], [], [(1, MONDAY), (1, TUESDAY), (2, MONDAY)]]
    for batch_id, rows in enumerate(batches):
        table.append_new(create_local_df(spark, rows, SCHEMA), batch_id, ["id"])
    assert ids(table.read()) == [1, 1, 2]


def test_number_of_folders_read_per_batch_is_bounded(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    n_folders = []
    with mock.patch.object(
        files, "list_names", wraps=files.list_names
    ) as list_names_spy:
        for batch_id in range(70):
            table.append(create_local_df(spark, [(batch_id, MONDAY)], SCHEMA), batch_id)
            input_files = table.read_before(batch_id + 1, [MONDAY]).inputFiles()
            n_folders.append(len({Path(file).parent for file in input_files}))
    assert max(n_folders) < 2 * table.MERGE_WIDTH and n_folders[-1] < table.MERGE_WIDTH
    assert table.path not in {call.args[1] for call in list_names_spy.call_args_list}
    assert ids(table.read()) == list(range(70))
    assert ids(table.read_before(69, [MONDAY])) == list(range(69))


@pytest.mark.parametrize("n_keys", [3, 2_000])
def test_read_keys_pushes_down_filter_only_for_small_key_sets(spark, tmp_path, n_keys):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), "id"
    )
    table.merge(spark.range(5_000))
    table.merge(spark.range(2))
    result_df = table.read_keys(spark.range(-1, n_keys))
    assert ids(result_df) == list(range(n_keys))
    assert ("PushedFilters: [In(id" in executed_plan(result_df)) == (n_keys == 3)
