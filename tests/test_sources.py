"""Tests for source table readers and the tables that jobs persist."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from donorlens.errors import InputsChangedError, MissingTableError, SchemaError
from donorlens.operators.quality import distinct_values
from donorlens.sources.csv_files import read_csv, read_csv_folder, write_csv
from donorlens.sources.flags import NewDataFlag
from donorlens.sources.incremental import AppendTable, Batch, KeyedTable
from donorlens.sources.scratch import create_scratch_dir, working_tables
from donorlens.sources.snapshots import VisitSnapshots
from donorlens.sources.tables import (
    pinned_tables,
    read_table,
    read_visits,
    stream_table,
)
from donorlens.sources.versions import COMPLETE_SUFFIX, VersionStore
from tests.awkward import make_daily_rows, make_visit_rows
from tests.support import (
    append_rows,
    collect_sorted_rows,
    setting,
    create_table_df,
    write_parquet,
)

OLD_LOG = make_visit_rows((1, "2024-01-01"), (1, "2024-01-01"), (2, None, None))
NEW_LOG = make_visit_rows((1, "2024-01-01"), (3, "2025-01-01"))
AUGUST = date(2024, 8, 18)
JANUARY = date(2025, 1, 27)


def test_reads_parquet_without_file_extension(spark, tmp_path):
    write_parquet(tmp_path / "visits", "visits", OLD_LOG)
    assert collect_sorted_rows(read_visits(spark, str(tmp_path))) == OLD_LOG


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_error_message_names_missing_table_or_column(spark, tmp_path, read):
    with pytest.raises(MissingTableError, match="'visits'"):
        read(spark, str(tmp_path), "visits")
    create_table_df(spark, "visits", OLD_LOG).drop("birth_date").write.parquet(
        str(tmp_path / "visits.parquet")
    )
    with pytest.raises(SchemaError, match="'visits' lacks .* birth_date"):
        read(spark, str(tmp_path), "visits")


def test_distinct_values_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="hospital"):
        distinct_values(
            create_table_df(spark, "donations_state", []), "donations_state", "hospital"
        )


def test_read_upcasts_numeric_types_and_drops_extra_columns(spark, tmp_path):
    visits = create_table_df(spark, "visits", OLD_LOG)
    source_df = visits.selectExpr(
        "smallint(birth_date) birth_date",
        "1 extra",
        "visit_date",
        "int(donor_id) donor_id",
    )
    source_df.write.parquet(str(tmp_path / "visits.parquet"))
    result_df = read_visits(spark, str(tmp_path))
    assert (result_df.dtypes, collect_sorted_rows(result_df)) == (
        visits.dtypes,
        OLD_LOG,
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_text = '\ufeffdaily,extra,state,date\r\n4,x,"The ""Cape"", Outer",2024-01-01\r\n,x,ALL ,2024-01-02\r\n'
    (tmp_path / "donations_state.csv").write_bytes(csv_text.encode())
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "donations_state")
    ) == make_daily_rows(
        ("2024-01-01", 'The "Cape", Outer', 4), ("2024-01-02", "ALL ", None)
    )


@pytest.mark.parametrize(
    "text", ["2024-02-30", "2024-03-05 junk", "2024", "20240-01-05", "2024-3-5"]
)
def test_invalid_date_in_csv_table_fails_job(spark, tmp_path, text):
    (tmp_path / "donations_state.csv").write_text(f"date,state,daily\n{text},ALL,1\n")
    with pytest.raises(SparkRuntimeException, match=f"no date: {text}"):
        read_table(spark, str(tmp_path), "donations_state").collect()


def test_newline_in_csv_field_requires_multi_line_option(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('state,total\nNorth,"3\n4"\n')
    assert collect_sorted_rows(
        read_csv(spark, str(path), {"total": "string"}, multi_line=True)
    ) == [("3\n4",)]
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(spark, str(path), {"state": "string"}).collect()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    df = spark.createDataFrame(
        [
            (2**63 - 1, date(1500, 2, 28), 1 / 365, True, ' a,"b"\\ '),
            (None, date(9999, 12, 31), None, None, None),
        ],
        "id bigint, day date, years double, flag boolean, text string",
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), dict(df.dtypes))
    ) == collect_sorted_rows(df)


def test_read_csv_folder_returns_one_table_per_csv_file(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    for name in ("a.csv", "codes.v2.csv", "notes.CSV", "a.csv.bak", "archive/b.csv"):
        (tmp_path / name).write_text(f"name\n{name}\n")
    tables = read_csv_folder(spark, str(tmp_path))
    assert {name: df.first().name for name, df in tables.items()} == {
        "a": "a.csv",
        "codes.v2": "codes.v2.csv",
    }


def test_pinned_tables_ignore_new_files_and_detect_overwritten_files(spark, tmp_path):
    data_dir = append_rows(tmp_path, visits=OLD_LOG)
    with pinned_tables(spark, data_dir, ["visits"]) as tables:
        append_rows(tmp_path, visits=NEW_LOG)
        assert collect_sorted_rows(tables["visits"]) == OLD_LOG
    with pytest.raises(InputsChangedError), pinned_tables(spark, data_dir, ["visits"]):
        write_parquet(next((tmp_path / "visits.parquet").iterdir()), "visits", [])


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, tmp_path):
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            assert Path(create_scratch_dir(spark)).parent == tmp_path


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        file = Path.from_uri(materialize(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.parents[1].exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session)


def test_latest_snapshot_is_current_regardless_of_write_order(spark, tmp_path):
    snapshots = VisitSnapshots(spark, str(tmp_path))
    for rows, snapshot_date in (
        (NEW_LOG, JANUARY),
        (OLD_LOG, AUGUST),
        (OLD_LOG, AUGUST),
    ):
        snapshots.store(create_table_df(spark, "visits", rows), snapshot_date)
    assert snapshots.dates() == [AUGUST, JANUARY]
    assert collect_sorted_rows(snapshots.read()) == NEW_LOG
    assert collect_sorted_rows(snapshots.read(AUGUST)) == OLD_LOG
    with pytest.raises(MissingTableError, match="2024-08-19"):
        snapshots.read(date(2024, 8, 19))


def test_failed_or_rejected_write_keeps_previous_snapshot_current(spark, tmp_path):
    snapshots = VisitSnapshots(spark, str(tmp_path))
    snapshots.store(create_table_df(spark, "visits", OLD_LOG), AUGUST)
    new_visits = create_table_df(spark, "visits", NEW_LOG).repartition(2)
    with pytest.raises(SchemaError, match="visit_date"):
        snapshots.store(
            new_visits.withColumn("visit_date", F.col("visit_date").cast("string")),
            JANUARY,
        )
    with pytest.raises(SparkRuntimeException):
        snapshots.store(
            new_visits.filter(F.assert_true(F.col("donor_id") < 3).isNull()), JANUARY
        )
    assert collect_sorted_rows(snapshots.read()) == OLD_LOG


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], compact_every=2
        ),
        {},
    )
    assert collect_sorted_rows(table.read()) == []
    for changes in (
        {1: 1, 2: 2},
        {2: 20, 3: 3},
        {1: None},
        {1: 10, 3: None},
        {4: None},
        {2: 200},
    ):
        table.upsert(
            spark.createDataFrame(changes.items(), "key int, value int"),
            deleted=F.col("value").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert collect_sorted_rows(table.changes_after(3)) == [(2, 200), (4, None)]


def test_replayed_batch_is_skipped_and_older_batch_is_rejected(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), "id bigint", ["id"])
    append_table = AppendTable(spark, str(tmp_path / "appended"), "id bigint")
    for write, read in (
        (keyed_table.upsert, keyed_table.read),
        (append_table.append, append_table.read),
    ):
        write_results = [
            write(spark.range(n, n + 1), Batch("a", batch_id))
            for n, batch_id in enumerate([0, 2, 2])
        ]
        assert (write_results, collect_sorted_rows(read())) == (
            [True, True, False],
            [(0,), (1,)],
        )
        with pytest.raises(ValueError, match="checkpoint"):
            write(spark.range(1), Batch("a", 0))
        with pytest.raises(ValueError, match="checkpoint"):
            write(spark.range(1), Batch("b", 2))


def test_append_table_compaction_preserves_rows_and_limits_folder_count(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint", compact_every=2)
    folder_counts = []
    for row_id in range(9):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        assert collect_sorted_rows(table.read()) == [(n,) for n in range(row_id + 1)]
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1, 2]


def test_new_data_flag_set_during_run_remains_pending(spark, tmp_path):
    flag = NewDataFlag(spark, str(tmp_path))
    assert flag.pending() is None
    flag.raise_for(spark.range(1, 3).toDF("feed_id"))
    pending_at_start = flag.pending()
    flag.raise_for(spark.range(2, 4).toDF("feed_id"))
    flag.clear(pending_at_start)
    assert collect_sorted_rows(flag.pending_feeds()) == [(2,), (3,)]
    flag.clear(flag.pending())
    assert (flag.pending(), collect_sorted_rows(flag.pending_feeds())) == (None, [])


def delete_folders(folders):
    """Simulate external cleanup by deleting the folders and their completion markers. Return the folder count."""
    for folder in folders:
        Path(folder + COMPLETE_SUFFIX).unlink()
        shutil.rmtree(folder)
    return len(folders)


@pytest.mark.parametrize("label", [None, "2025-01-27"])
def test_new_version_is_current_after_superseded_versions_are_deleted(
    spark, tmp_path, label
):
    store = VersionStore(spark, str(tmp_path))
    version_folders = []
    for row_count in (1, 2, 3):
        store.write(spark.range(row_count), label)
        version_folders.append(store.folder())
    assert store.superseded() == version_folders[:2]
    delete_folders(version_folders[:2])
    store.write(spark.range(4), label)
    assert store.read().count() == 4


def test_snapshot_is_superseded_only_by_later_write_for_same_date(spark, tmp_path):
    snapshots = VisitSnapshots(spark, str(tmp_path))
    for rows, snapshot_date in [
        (OLD_LOG, AUGUST),
        (OLD_LOG, JANUARY),
        (NEW_LOG, JANUARY),
    ]:
        snapshots.store(
            spark.createDataFrame(
                rows, "donor_id long, visit_date date, birth_date int"
            ),
            snapshot_date,
        )
    assert [delete_folders(snapshots.superseded()) for _ in range(2)] == [1, 0]
    assert [
        snapshots.read(snapshot_date).count() for snapshot_date in snapshots.dates()
    ] == [len(OLD_LOG), len(NEW_LOG)]


def test_deleting_superseded_folders_preserves_table_and_flag_state(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), "key long, id long", ["key"], compact_every=2
    )
    append_table = AppendTable(
        spark, str(tmp_path / "appended"), "id long", compact_every=2
    )
    flag = NewDataFlag(spark, str(tmp_path / "flag"))
    for row_id in range(7):
        batch_df = spark.range(row_id, row_id + 1, numPartitions=1).selectExpr(
            "id % 4 AS key", "id", "id AS feed_id"
        )
        keyed_table.upsert(batch_df)
        append_table.append(batch_df)
        flag.raise_for(batch_df)
        if row_id < 5:
            flag.clear(flag.pending())
        delete_folders(
            keyed_table.superseded() + append_table.superseded() + flag.superseded()
        )
    assert collect_sorted_rows(keyed_table.read()) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    assert collect_sorted_rows(append_table.read()) == [
        (row_id,) for row_id in range(7)
    ]
    assert collect_sorted_rows(flag.pending_feeds()) == [(5,), (6,)]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 7
