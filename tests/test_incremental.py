"""Tests for stored tables and incremental merges. The malformed rows are synthetic."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tallymill.incremental.ratings import (
    MovieRatingAverages,
    SimilarUsers,
    upsert_rating_lines,
    merge_rating_delivery,
    get_ratings_table,
)
from tallymill.incremental.stored_table import StoredTable
from tallymill.incremental.visits import DailyDomainCounts, merge_history_export
from tallymill.settings import SNAPSHOT_EVERY, STORE_BUCKETS, configured
from tallymill.sources.tables import read_table
from tests.compare import to_tuples
from tests.support import to_webkit_timestamp, frame, rating_lines, write_tables

SCHEMA = "key STRING, n BIGINT"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_new_table_is_empty(table):
    assert table.next_version() == 0
    assert table.read().columns == ["key", "n"]
    assert table.read().isEmpty()


def test_upsert_sums_is_idempotent_per_version(spark, table, at_any_size):
    for version, n in [(0, 1), (1, 10), (1, 10), (0, 1)]:
        table.upsert_sums(
            frame(spark, [(None, n), (f"v{version}", n)], SCHEMA), "n", version
        )
    assert dict(to_tuples(table.read())) == {None: 11, "v0": 1, "v1": 10}
    assert dict(to_tuples(table.changes(1))) == {None: 11, "v1": 10}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(frame(spark, [("a", 1)], SCHEMA), 0)
    failing_col = when(col("id") < 7, col("id")).otherwise(raise_error(lit("stopped")))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.upsert(
            spark.range(8).select(F.hex("id").alias("key"), failing_col.alias("n")), 1
        )
    assert to_tuples(table.read()) == [("a", 1)]
    table.upsert(frame(spark, [("a", 2)], SCHEMA), 1)
    assert to_tuples(table.read()) == [("a", 2)]


def test_files_without_success_marker_are_ignored(spark, table):
    writer = frame(spark, [("a", 9, 0)], f"{SCHEMA}, _version BIGINT").write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{table.path}/{0:012d}-changes-of-16-{'f' * 32}/bucket=0")
    table.upsert(frame(spark, [("a", 1)], SCHEMA), 0)
    assert to_tuples(table.read()) == [("a", 1)]


def test_snapshots_limit_directories_scanned_on_read(spark, table):
    with configured(spark, {SNAPSHOT_EVERY.key: "2", STORE_BUCKETS.key: "1"}):
        for version in range(6):
            table.upsert(
                frame(spark, [("last", version), (f"v{version}", 0)], SCHEMA), version
            )
    assert dict(to_tuples(table.read())) == {"last": 5} | {
        f"v{version}": 0 for version in range(6)
    }
    dirs_read = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert len(dirs_read) == 2
    assert table.superseded() and not dirs_read & {
        Path(p).name for p in table.superseded()
    }


def test_snapshot_rewrites_only_frequently_updated_buckets(spark, table):
    table.upsert(frame(spark, [(f"k{n}", 0) for n in range(200)], SCHEMA), 0)
    with configured(spark, {SNAPSHOT_EVERY.key: "2", STORE_BUCKETS.key: "3"}):
        for version in (1, 2, 3):
            table.upsert_sums(frame(spark, [("k7", 1)], SCHEMA), "n", version)
    assert len(list(Path(table.path).glob("*-snapshot-*/bucket=*"))) == 1
    assert dict(to_tuples(table.read())) == {f"k{n}": 3 * (n == 7) for n in range(200)}
    assert [Path(path).name[11:20] for path in table.superseded()] == [
        "2-changes",
        "1-changes",
    ]


def test_read_rejects_unbucketed_table(table):
    Path(table.path, f"{0:012d}-changes-{'f' * 32}").mkdir(parents=True)
    with pytest.raises(ValueError, match="without buckets"):
        table.read()


def test_merging_one_rating_reads_one_bucket_per_table(spark, tmp_path, monkeypatch):
    views = [
        MovieRatingAverages(spark, str(tmp_path)),
        SimilarUsers(spark, str(tmp_path), min_common=1),
    ]

    def merge(lines: list[tuple], version: int) -> None:
        upsert_rating_lines(
            views[0].ratings,
            frame(spark, lines, "line_id BIGINT, line STRING"),
            version,
        )
        for view in views:
            view.follow(version)

    merge(rating_lines({user: {0: 2, 1 + user: 3} for user in range(99)}), version=0)
    buckets_read = defaultdict(set)
    original_scan = StoredTable._scan

    def record_and_scan(table, bucket_dirs, *args):
        buckets_read[Path(table.path).name] |= {bucket for _, bucket in bucket_dirs}
        return original_scan(table, bucket_dirs, *args)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_scan", record_and_scan)
        merge([(1_000, "500,0,5")], version=1)
    bucket_counts = {name: len(buckets) for name, buckets in buckets_read.items()}
    assert bucket_counts == {"ratings": 1, "subtotals": 1, "ratings_by_movie": 1}
    assert to_tuples(views[0].table.changes(1)) == [(0, 100, 2.03)]
    assert views[1].table.changes(1).count() == 99


@pytest.mark.parametrize("order", ["ab", "baba"])
def test_rating_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    batches = {
        "a": write_tables(
            tmp_path / "a", rating_lines=[(1, "1,1,2"), (5, "1,2,5"), (2, "2,1,3")]
        ),
        "b": write_tables(
            tmp_path / "b", rating_lines=[(3, "01,1,4"), (4, "1,2,1"), (6, "2,1,x")]
        ),
    }
    store = str(tmp_path / "store")
    for name in order:
        merged_df = merge_rating_delivery(spark, batches[name], store=store)
    assert sorted(to_tuples(merged_df)) == [
        (1, 1, 4.0, 3),
        (1, 2, 5.0, 5),
        (2, 1, 3.0, 2),
    ]
    assert all(
        get_ratings_table(spark, store).changes(v).isEmpty()
        for v in range(2, len(order))
    )


def test_rating_merge_requires_parquet_input_with_line_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="must be Parquet"):
        merge_rating_delivery(
            spark, {"rating_lines": "ratings.csv"}, store=str(tmp_path)
        )


def export(output_dir: Path, urls: list[tuple], *visits: tuple[int, int, str]) -> str:
    rows = [
        (visit_id, url_id, to_webkit_timestamp(day)) for visit_id, url_id, day in visits
    ]
    return write_tables(output_dir, urls=urls, visits=rows)


def test_overlapping_exports_count_each_visit_once(spark, tmp_path, at_any_size):
    urls = [(1, "//a", 0), (2, "no domain", 0), (3, "//listed-later", 0)]
    shared_visits = [(2, 2, "2020-03-01"), (3, 3, "2020-03-01")]
    exports = [
        export(tmp_path / "1", urls[:2], (1, 1, "2020-03-01"), *shared_visits),
        export(tmp_path / "2", urls),
        export(
            tmp_path / "3",
            urls,
            *shared_visits,
            (4, 2, "2020-03-01"),
            (5, 1, "1601-01-01"),
        ),
    ]
    for data in exports:
        counts = merge_history_export(spark, data, store=str(tmp_path / "store"))
    day = date(2020, 3, 1)
    assert set(to_tuples(counts)) == {
        (day, "a", 1),
        (day, None, 2),
        (day, "listed-later", 1),
    }


def test_merge_interrupted_between_writes_recovers_on_next_run(spark, tmp_path):
    data = export(
        tmp_path / "export", [(1, "//a", 0)], (1, 1, "2020-03-01"), (2, 1, "2020-03-01")
    )
    store = str(tmp_path / "store")
    urls = read_table(spark, data, "urls")
    visits = read_table(spark, data, "visits")
    DailyDomainCounts(spark, store).record(urls, visits)
    assert to_tuples(merge_history_export(spark, data, store=store)) == [
        (date(2020, 3, 1), "a", 2)
    ]
