"""Journal tests: idempotent appends, low write amplification and consistent reads across compaction."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from marketsift.sources import files
from marketsift.sources.journals import Journal
from tests.builders import collect_sorted, make_df
from tests.stored_files import list_data_files, stop, unreadable

SUMS_SCHEMA = "key bigint, total bigint"
COLUMNS = ("key", "total")


@pytest.fixture
def journal(lake) -> Journal:
    return lake.journal(
        "sums", SUMS_SCHEMA, lambda df: df.groupBy("key").sum("total").toDF(*COLUMNS)
    )


def add(journal: Journal, batch_id: str, *rows: tuple) -> None:
    journal.append(make_df(journal.spark, SUMS_SCHEMA, rows).coalesce(1), batch_id)


def test_batches_merge_on_read_and_append_is_idempotent(journal):
    assert (
        collect_sorted(journal.read()),
        journal.last_batch(),
        journal.n_batches(),
    ) == ([], None, 0)
    add(journal, "first", (1, 10), (2, 20))
    with unreadable(list_data_files(journal.path)):
        add(journal, "second_one.2", (2, 1), (3, 1))
    files_before = list_data_files(journal.path)
    add(journal, "second_one.2", (2, 1), (3, 1))
    assert list_data_files(journal.path) == files_before
    assert collect_sorted(journal.read()) == [(1, 10), (2, 21), (3, 1)]

    journal.fold()
    assert collect_sorted(journal.entries()) == [(1, 10), (2, 21), (3, 1)]
    assert (journal.last_batch(), journal.n_batches()) == ("second_one.2", 2)


def test_compaction_skips_large_segment_and_limits_directory_count(spark, journal):
    journal = replace(journal, max_segments=3)
    journal.append(
        spark.range(50_000).select(xxhash64("id"), lit(0)).toDF(*COLUMNS), "base"
    )
    with unreadable(list_data_files(journal.path)):
        for batch_no in range(8):
            add(journal, str(batch_no), (batch_no % 2, batch_no))
            assert len(journal.segments()) <= 3
    assert len({path.parent for path in list_data_files(journal.path)}) <= 5
    assert collect_sorted(journal.read().where("total > 0")) == [(0, 12), (1, 16)]


def test_read_ignores_uncommitted_append_or_compaction(journal, monkeypatch):
    add(journal, "a", (1, 1))
    add(journal, "b", (1, 2))
    for write in (lambda: add(journal, "c", (1, 4)), journal.fold):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(files, "touch", stop)
            write()
        assert collect_sorted(journal.read()) == [(1, 3)]
    add(journal, "c", (1, 4))
    assert collect_sorted(journal.read()) == [(1, 7)]
