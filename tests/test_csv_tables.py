from basketline.session import session_setting
from basketline.sources.csv_tables import (
    read_csv_table,
    write_csv_file,
    write_csv_table,
)
from basketline.sources.scratch import materialize
from tests.support import assert_same_rows

ID_SCHEMA = {"id": "bigint"}


def test_large_partition_is_written_as_bounded_part_files(spark, tmp_path):
    df = spark.range(250, numPartitions=1)
    path = write_csv_table(df, str(tmp_path / "table"), part_rows=100)
    parts = (tmp_path / "table").glob("part-*")
    assert sorted(len(part.read_text().splitlines()) - 1 for part in parts) == [
        50,
        100,
        100,
    ]
    assert_same_rows(read_csv_table(spark, path, ID_SCHEMA), df)


def test_csv_file_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    df = spark.range(2_000)
    path = write_csv_file(df, str(tmp_path / "table.csv"))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        assert read_csv_table(spark, path, ID_SCHEMA).rdd.getNumPartitions() == 1
        split_df = read_csv_table(spark, path, ID_SCHEMA, multi_line=False)
        assert split_df.rdd.getNumPartitions() > 3
        assert_same_rows(split_df, df)


def test_materialized_input_stays_readable_after_write_and_overwrite(spark, tmp_path):
    df = materialize(spark.range(5))
    for _ in range(2):
        path = write_csv_table(df, str(tmp_path / "table"))
    assert_same_rows(read_csv_table(spark, path, ID_SCHEMA), df)
