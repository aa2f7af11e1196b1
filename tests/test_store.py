"""Tests that publishing tables is atomic and preserves existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.schemas import LONG, STRING, build_schema
from tallyhouse.sources.scratch import ScratchSpace, get_checkpoint_dir
from tallyhouse.sources.store import NULL_PARTITION, Store, Table
from tests.compare import rows

NOTES = Table("notes", build_schema(text=STRING, year=LONG), partition_by="year")
REJECTS = Table("scraps", build_schema(why=STRING, year=LONG), partition_by="year")


@pytest.fixture
def notes(spark):
    def make_notes(*records: tuple):
        return spark.createDataFrame(list(records), "text string, year int")

    return make_notes


def _list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_replace_overwrites_rows_and_enforces_declared_schema(store, notes):
    store.replace(NOTES, notes(("old", 1)))
    store.replace(
        NOTES, notes(("new", None)).select("year", "text", lit(0).alias("extra"))
    )
    assert store.read(NOTES).schema == NOTES.schema
    assert rows(store.read(NOTES)) == [("new", None)]


def test_empty_table_is_readable_and_unknown_table_raises(store, notes):
    store.replace(NOTES, notes())
    assert rows(store.read(NOTES)) == []
    with pytest.raises(LookupError, match="scraps"):
        store.read(REJECTS)


def test_failed_draft_is_rolled_back(store, target, notes):
    store.replace(NOTES, notes(("old", 1)))
    files_before = _list_data_files(target)
    with pytest.raises(ZeroDivisionError), store.draft() as draft:
        draft.replace(NOTES, notes(("new", 1)))
        assert rows(store.read(NOTES)) == [("old", 1)]
        draft.marks["done"] = 1 // 0
    assert rows(store.read(NOTES)) == [("old", 1)]
    assert _list_data_files(target) == files_before


def test_replace_preserves_earlier_releases_and_unmanaged_files(store, target, notes):
    old_df = store.replace(NOTES, notes(("old", 1)))
    old_dir = Path(store.latest().paths(NOTES)[0]).parent
    Path(target, "minutes.txt").write_text("not the library's")
    store.replace(NOTES, notes(("new", 1)))
    assert rows(old_df) == [("old", 1)]
    assert Path(target, "minutes.txt").exists()
    assert store.superseded() == [str(old_dir)]


def test_store_removes_only_its_own_superseded_loads(spark, store, target, notes):
    earlier_run_df = Store(spark, target).replace(NOTES, notes(("earlier run", 1)))
    Path(target, "minutes.txt").write_text("not the library's")
    current_run_dfs = [
        store.replace(NOTES, notes((text, 1)))
        for text in ("oldest", "recent", "latest")
    ]
    store.remove_own_superseded(kept_releases=2)
    files = (
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (earlier_run_df, *current_run_dfs)
    )
    assert [file.exists() for file in files] == [True, False, True, True]
    assert Path(target, "minutes.txt").exists()


def test_replaced_partition_is_superseded_while_its_load_is_still_referenced(
    store, notes
):
    store.replace(NOTES, notes(("kept", 1), ("old", 10), ("old", None)))
    (first_load,) = store.latest().paths(NOTES)
    with store.draft() as draft:
        draft.replace_partitions(NOTES, [10, None], notes(("new", 10)))
    assert store.superseded() == [
        f"{first_load}/year={year}" for year in (10, NULL_PARTITION)
    ]


def test_reader_sees_releases_from_other_writers(spark, store, target, notes):
    store.replace(NOTES, notes(("own", 1)))
    assert store.latest().number == 1
    for text in ("second", "third"):
        Store(spark, target).replace(NOTES, notes((text, 1)))
    assert rows(store.read(NOTES)) == [("third", 1)]
    assert rows(store.release(2).read(NOTES)) == [("second", 1)]


def test_concurrent_write_conflict_rejects_later_commit(store, notes):
    with pytest.raises(FileExistsError), store.draft() as stale_draft:
        stale_draft.replace(NOTES, notes(("slower", 1)))
        store.replace(NOTES, notes(("faster", 1)))
    assert rows(store.read(NOTES)) == [("faster", 1)]


def test_partitions_are_replaced_across_appends(store, notes):
    with store.draft() as draft:
        draft.append(NOTES, notes(("a", 1), ("b", 11), ("c", None), ("d", 2)))
        draft.append(NOTES, notes(("e", 1), ("f", -1)))
    with store.draft() as draft:
        draft.replace_partitions(NOTES, [1, None, 2], notes(("g", 1)))
    assert rows(store.read(NOTES)) == [("b", 11), ("f", -1), ("g", 1)]


def test_append_split_routes_each_row_to_one_table(store, notes):
    mixed_df = notes(("a", 1), ("b", 2), (None, 3)).withColumn("why", lit("odd"))
    with store.draft() as draft:
        draft.append_split(mixed_df, col("text") == "a", NOTES, REJECTS)
        draft.append_split(mixed_df.limit(0), lit(True), NOTES, REJECTS)
    assert rows(store.read(NOTES)) == [("a", 1)]
    assert rows(store.read(REJECTS)) == [("odd", 2), ("odd", 3)]


def test_compaction_merges_small_appends_and_skips_large_load(spark, store, notes):
    archive_df = spark.range(50_000).selectExpr("string(id) AS text", "0 AS year")
    archive_files = set(store.replace(NOTES, archive_df).inputFiles())
    for text in "abcde":
        with store.draft() as draft:
            draft.append(NOTES, notes((text, 1)))
            draft.compact(NOTES, most_folders=3)
    files = set(store.read(NOTES).inputFiles())
    assert archive_files < files and len(files - archive_files) == 1
    assert rows(store.read(NOTES).filter("year = 1")) == [(text, 1) for text in "abcde"]


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with ScratchSpace(spark) as scratch:
        (file,) = scratch.keep(spark.range(1).coalesce(1)).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists()
        assert path.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert not path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
