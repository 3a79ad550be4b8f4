"""Two databases in one destination: rows with one id stay apart, and stops lose nothing."""

import pytest

from cartwright.sources.table_group import GroupChange
from cartwright.streaming import merged
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_tables_equal_each_database_replicated_alone(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(merged.merge_source_databases(spark, root), duckdb_over(root), merged.MERGE_SOURCE_DATABASES_SQL)


@pytest.mark.parametrize("stopped_write", [2, 5])
def test_a_stopped_run_is_completed_by_the_next(spark, data_root, tmp_path, monkeypatch, stopped_write):
    root, writes, write = f"{data_root}/sf0.001", [], GroupChange.write

    def counted(self, *args, **kwargs):
        writes.append(args[0])
        if len(writes) == stopped_write:
            raise RuntimeError("stopped")
        write(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(GroupChange, "write", counted)
        with pytest.raises(Exception, match="stopped"):
            merged.merge_source_databases(spark, root, str(tmp_path))
    for _ in range(2):
        got = merged.merge_source_databases(spark, root, str(tmp_path))
    assert_same_rows(got, duckdb_over(root), merged.MERGE_SOURCE_DATABASES_SQL)
