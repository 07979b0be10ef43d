"""Test atomic table writes, constraint enforcement, and shared scratch storage and its cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, isnull
from pyspark.sql.types import StructType

from guildhall.schemas import DATE, LONG, TEXT, TableSpec, optional, required
from guildhall.session import run_in_parallel
from guildhall.storage import compaction
from guildhall.storage.compaction import compact
from guildhall.storage.constraints import ConstraintError
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from guildhall.storage.table import UNDATED, Batch, Table, publish
from tests.comparison import values
from tests.samples import write_rows

NOTES_SPEC = TableSpec(
    "notes",
    StructType(required(id=LONG, text=TEXT) + optional(day=DATE)),
    id_column="id",
    month_column="day",
)
MAY, JUNE = date(2024, 5, 9), date(2024, 6, 30)
EXISTING_ROWS = [(1, "may", MAY), (2, "june", JUNE), (5, "whenever", None)]


def as_dicts(rows):
    return [dict(zip(NOTES_SPEC.columns, row)) for row in rows]


def create_notes_df(spark, *rows):
    return create_dataframe(spark, as_dicts(rows), NOTES_SPEC.schema.toNullable())


@pytest.fixture
def table(spark, root):
    notes_table = Table(spark, root, NOTES_SPEC)
    notes_table.replace(create_notes_df(spark, *EXISTING_ROWS))
    return notes_table


def test_missing_table_reads_as_empty_with_declared_schema(spark, root):
    df = Table(spark, root, NOTES_SPEC).read()
    assert df.dtypes == [("id", "bigint"), ("text", "string"), ("day", "date")]
    assert df.isEmpty()


def test_partition_overwrite_preserves_files_of_other_partitions(spark, root, table):
    other_dirs = table.folders(["2024-05-01", UNDATED])
    table.replace(create_notes_df(spark, (3, "new", JUNE)), parts=["2024-06-01"])
    reopened = Table.open(spark, root, "notes")
    assert values(reopened.read(), "id") == [(1,), (3,), (5,)]
    assert reopened.folders(["2024-05-01", UNDATED]) == other_dirs
    assert all(
        "month=2024-06-01" in path
        for path in reopened.read(["2024-06-01"]).inputFiles()
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(7, "fine", MAY), (8, None, JUNE)], "notes.text must not be null"),
        ([(7, "one", MAY), (7, "two", JUNE)], "would repeat the id 7"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(
    spark, root, table, rows, complaint
):
    with pytest.raises(Exception, match=complaint):
        table.replace(create_notes_df(spark, *rows))
    assert values(Table(spark, root, NOTES_SPEC).read()) == EXISTING_ROWS


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, root):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    numbers_df = spark.range(1000, numPartitions=3)
    table = Table(spark, root, TableSpec("numbers", numbers_df.schema, id_column="id"))
    metrics = table.replace(
        numbers_df.mapInArrow(fail_first_attempt, numbers_df.schema), total=F.sum("id")
    )
    assert (metrics["total"], table.read().count()) == (sum(range(1000)), 1000)


def test_read_returns_latest_version(spark, root, table):
    for _ in range(11):
        table.recreate()
    table.append(create_notes_df(spark, EXISTING_ROWS[0]))
    assert values(Table(spark, root, NOTES_SPEC).read()) == EXISTING_ROWS[:1]


def test_draft_is_not_visible_until_committed(spark, root, table):
    draft = table.draft(create_notes_df(spark, EXISTING_ROWS[0]))
    assert (
        draft.rows == 1
        and values(Table(spark, root, NOTES_SPEC).read()) == EXISTING_ROWS
    )
    table.commit(draft)
    assert values(Table(spark, root, NOTES_SPEC).read()) == EXISTING_ROWS[:1]


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, root, table):
    Table(spark, root, NOTES_SPEC).append(create_notes_df(spark, (6, "first", MAY)))
    with pytest.raises(FileExistsError):
        table.append(create_notes_df(spark, (6, "second", MAY)))
    assert values(Table(spark, root, NOTES_SPEC).read()) == [
        *EXISTING_ROWS,
        (6, "first", MAY),
    ]


def test_replayed_batch_is_appended_once(spark, root):
    batches = [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1)]
    for row_id, batch in enumerate(batches, 1):
        Table(spark, root, NOTES_SPEC).append(
            create_notes_df(spark, (row_id, "text", MAY)), batch
        )
    assert values(Table(spark, root, NOTES_SPEC).read(), "id") == [(1,), (3,), (4,)]


def test_append_rejects_reused_id(spark, table):
    with pytest.raises(Exception, match="need ids above 5"):
        table.append(create_notes_df(spark, (2, "again", MAY)))


def test_last_id_is_preserved_on_replace_and_reset_on_recreate(spark, table):
    table.replace(create_notes_df(spark, EXISTING_ROWS[0]))
    assert table.last_id == 5
    table.recreate()
    assert (table.last_id, table.read().count()) == (0, 0)


def test_partition_overwrite_does_not_modify_adopted_files(spark, root, tmp_path):
    source_path = tmp_path / "notes.parquet"
    write_rows(source_path, NOTES_SPEC, as_dicts(EXISTING_ROWS))
    original_bytes = source_path.read_bytes()
    table = Table(spark, root, NOTES_SPEC)
    for _ in range(2):
        table.adopt(str(source_path))
    table.replace(create_notes_df(spark, (6, "new", MAY)), parts=["2024-05-01"])
    assert values(table.read(), "id") == [(2,), (5,), (6,)]
    assert values(table.read(["2024-05-01", UNDATED]), "id") == [(5,), (6,)]
    assert source_path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        table.adopt(str(source_path))


def test_adopt_rejects_files_with_missing_columns(spark, root, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "ids"))
    with pytest.raises(ConstraintError, match="lacks the declared columns text, day"):
        Table(spark, root, NOTES_SPEC).adopt(str(tmp_path / "ids"))


def test_month_filter_is_pushed_down_to_adopted_table_scan(
    spark, root, tmp_path, capsys
):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        None,
    ]
    write_rows(
        tmp_path / "notes",
        NOTES_SPEC,
        as_dicts((n, "", day) for n, day in enumerate(days)),
    )
    table = Table(spark, root, NOTES_SPEC)
    table.adopt(str(tmp_path / "notes"))
    filtered_df = table.read(["2023-12-01", "2024-01-01", "2024-03-01"])
    assert values(filtered_df, "id") == [(0,), (1,), (3,)]
    filtered_df.explain("formatted")
    pushed_filter = (
        "And(GreaterThanOrEqual(day,2023-12-01),LessThanOrEqual(day,2024-01-31))"
    )
    assert pushed_filter in capsys.readouterr().out
    table.replace(create_notes_df(spark), parts=["2024-02-01", UNDATED])
    assert values(table.read()) == values(filtered_df)


def amend(table, *rows):
    table.amend(create_notes_df(table.spark, *rows), removed=isnull("text"))


def test_amendments_are_merged_on_read_until_partition_is_rewritten(spark, root, table):
    base_files = set(table.read().inputFiles())
    amend(table, (1, "first", MAY), (2, None, JUNE), (6, "new", JUNE))
    amend(table, (1, "second", MAY))
    expected = [(1, "second", MAY), EXISTING_ROWS[2], (6, "new", JUNE)]
    assert values(Table(spark, root, NOTES_SPEC).read()) == expected
    assert values(table.read(["2024-06-01"])) == expected[2:]
    assert base_files < set(table.read().inputFiles())

    table.replace(create_notes_df(spark, (2, "back", JUNE)), parts=["2024-06-01"])
    assert values(table.read()) == [expected[0], (2, "back", JUNE), EXISTING_ROWS[2]]
    assert not table.amendment_folders()


def test_amendments_are_compacted_once_they_exceed_base_table_size(table, monkeypatch):
    monkeypatch.setattr(compaction, "AMENDMENTS_BETWEEN_LOOKS", 1)
    pending_counts = []
    for i in range(3):
        amend(table, (1, str(i), MAY))
        compaction.compact_if_needed(table)
        pending_counts.append(len(table.amendment_folders()))
    assert pending_counts[0] == 1 and 0 in pending_counts
    assert values(table.read()) == [(1, "2", MAY), *EXISTING_ROWS[1:]]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, root, table
):
    new_rows = [(n, "more", MAY) for n in range(6, 30)]
    table.append(create_notes_df(spark, *new_rows), Batch("a", 3))
    untouched_dirs = table.folders(["2024-06-01", UNDATED])
    appended_dir = Path(table.folders()[-1]).parent
    reopened = Table(spark, root, NOTES_SPEC)
    result = compact(reopened, file_rows=10)
    assert values(reopened.read()) == EXISTING_ROWS + new_rows and reopened.has_taken(
        Batch("a", 3)
    )
    assert reopened.folders(["2024-06-01", UNDATED]) == untouched_dirs

    rows_per_file = values(
        reopened.read(["2024-05-01"]).groupBy(input_file_name()).count(), "count"
    )
    assert max(rows_per_file) <= (10,) and len(rows_per_file) <= 1 + 25 // 5
    assert result == compaction.CompactionResult(
        4, 2 + len(rows_per_file), ["2024-05-01"], [str(appended_dir)]
    )
    assert (
        appended_dir.exists() and compact(reopened, file_rows=10).parts_rewritten == []
    )


def test_compaction_deletes_only_files_written_by_same_job(spark, table):
    table.append(create_notes_df(spark, (6, "more", MAY)))
    appended_dir = Path(table.folders()[-1])
    assert compact(table).retired_folders == [] and not appended_dir.exists()


def test_compaction_aborts_if_rows_would_change(spark, root, table, monkeypatch):
    amend(table, (1, "may", MAY))
    original_draft = table.draft
    monkeypatch.setattr(
        table,
        "draft",
        lambda rows, **kwargs: original_draft(rows.replace("may", "x"), **kwargs),
    )
    with pytest.raises(ConstraintError, match="would change its rows"):
        compact(table)
    assert values(Table(spark, root, NOTES_SPEC).read()) == EXISTING_ROWS


def test_catalog_entry_returns_current_rows_after_each_write_type(
    spark, root, tmp_path
):
    write_rows(tmp_path / "notes", NOTES_SPEC, as_dicts(EXISTING_ROWS))
    Table(spark, root, NOTES_SPEC).adopt(str(tmp_path / "notes"))
    reader_session = spark.newSession()

    def attempt_invalid_write(table):
        with pytest.raises(ConstraintError):
            table.replace(create_notes_df(spark, EXISTING_ROWS[0], EXISTING_ROWS[0]))

    for write in [
        *2 * [lambda table: table.name_in_catalog("shop.notes")],
        lambda table: table.replace(
            create_notes_df(spark, (6, "new", MAY)), parts=["2024-05-01"]
        ),
        lambda table: amend(
            table, (6, "newer", MAY), (2, None, JUNE), (7, "added", None)
        ),
        lambda table: amend(table, (6, "newest", MAY)),
        attempt_invalid_write,
        compact,
        Table.recreate,
    ]:
        write(table := Table(spark, root, NOTES_SPEC))
        assert values(reader_session.table("shop.notes")) == values(table.read())
        assert reader_session.table("shop.notes").dtypes == table.read().dtypes


def test_publish_overwrites_existing_table(spark, root):
    publish(spark.range(3), "numbers", root)
    assert values(publish(spark.range(5, 6), "numbers", root)) == [(5,)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(rows):
        return Path(rows.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        [scoped_df] = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scoped_df)


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.store(spark.range(3), rows=count("*"))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    second_df, metrics = checkpointer.store(first_df.filter("id > 0"), rows=count("*"))
    assert (values(second_df), metrics, first_file.exists()) == (
        [(1,), (2,)],
        {"rows": 2},
        False,
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session({}))
