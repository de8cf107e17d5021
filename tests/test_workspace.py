from pathlib import Path
from urllib.parse import urlparse

from schemaferry.workspace import materialize, release, scratch_scope


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(source_df)
    folders = get_table_folder(source_df), get_table_folder(scratch_df)
    release(source_df, scratch_df, scratch_df)
    assert [folder.exists() for folder in folders] == [True, False]


def test_scratch_scope_releases_only_tables_created_within_it(spark):
    outer_dir = get_table_folder(materialize(spark.range(3)))
    with scratch_scope():
        inner_dir = get_table_folder(materialize(spark.range(3)))
    assert outer_dir.exists() and not inner_dir.exists()
