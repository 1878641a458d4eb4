import pyarrow.parquet as pq

from tallystar.warehouse.table import Table


def test_unpartitioned_and_partitioned_writes_use_zstd_compression(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"})
    table.append(spark.range(0, 10, 1, 1))
    table.stage_parts(spark.range(0, 10, 1, 1).selectExpr("id", "id % 2 AS part"))
    columns = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.rglob("part-*")
    ]
    assert [column.compression for column in columns] == ["ZSTD"] * 3
