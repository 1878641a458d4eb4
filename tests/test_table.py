import pytest
from pyspark.errors import PySparkException

from tallystar.sources.files import FileSystem
from tallystar.warehouse.table import Table, part_of
from tests.builders import collect_sorted_rows

SCHEMA = {"id": "int", "note": "string"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().isEmpty()


def test_reads_use_snapshot_isolation(spark, table):
    assert table.append(spark.range(2)) == 2
    snapshot_df = table.read()
    assert table.append(spark.range(2, 3), batch_id=4) == 1
    reopened_table = Table(spark, table.path, SCHEMA)
    assert collect_sorted_rows(reopened_table.read()) == [
        (0, None),
        (1, None),
        (2, None),
    ]

    table.replace(table.read().filter("id = 2"))
    assert collect_sorted_rows(reopened_table.read(), "id") == [(2,)]
    assert reopened_table.note("batch_id") == 4
    assert collect_sorted_rows(snapshot_df, "id") == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="made up"):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('made up')) AS id")
        )
    assert collect_sorted_rows(table.read(), "id") == [(0,)]


def test_staged_partitions_are_invisible_until_published(spark, table):
    staged_dirs = table.stage_parts(
        spark.range(4).selectExpr("int(id)", "IF(id < 3, 'a', 'b') AS part")
    )
    assert list(map(part_of, staged_dirs)) == ["a", "b"]
    assert table.read().isEmpty()
    table.publish(staged_dirs[1:])
    assert collect_sorted_rows(table.read()) == [(3, None)]


def test_journal_entry_is_never_overwritten(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    entry_path = str(tmp_path / "1.json")
    fs.create(entry_path, "first", draft=str(tmp_path / "a"))
    with pytest.raises(FileExistsError):
        fs.create(entry_path, "second", draft=str(tmp_path / "b"))
    assert fs.read_last(entry_path) == "first"


def test_expire_removes_only_superseded_data_from_current_run(spark, table, tmp_path):
    def overwrite(target: Table, row_count: int) -> str:
        target.replace(spark.range(row_count))
        return target.folders()[0]

    other_run_dir = overwrite(Table(spark, table.path, SCHEMA), 1)
    overwrite(table, 2)
    published_dir = overwrite(table, 3)
    (staged_dir,) = table.stage(spark.range(4))
    table.expire()
    remaining_dirs = {path.name for path in (tmp_path / "a table").iterdir()}
    assert remaining_dirs == {"_journal", other_run_dir, published_dir, staged_dir}
    assert table.read().count() == 3
