"""Tests for domain extraction, WebKit timestamps and browsing reports."""

from datetime import date, datetime

from tallymill.functions.browser_time import to_browser_time
from tallymill.plans import browsing
from tests.compare import to_tuples
from tests.support import to_webkit_timestamp, get_query_plan

EXPECTED_DOMAINS = {
    "https://www.example.com/a": "example.com",
    "http://example.com": "example.com",
    "https://awww.example.com/x": "aexample.com",
    "https://wwwww.w.example/": "www.example",
    "https://WWW.Example.com:8080/x": "WWW.Example.com:8080",
    "https://example.com?q=1": "example.com?q=1",
    "https://u@example.com/a//b": "u@example.com",
    "view/source//inner/x": "inner",
    "file:///C:/a.txt": "",
    "about:blank": None,
    "": None,
    None: None,
}


def test_extracts_domains_from_urls(spark, tables):
    data_dir = tables(urls=[(i, url, 0) for i, url in enumerate(EXPECTED_DOMAINS)])
    assert dict(to_tuples(browsing.url_domains(spark, data_dir))) == dict(
        enumerate(EXPECTED_DOMAINS.values())
    )


def test_converts_dates_and_datetimes_to_webkit_timestamps():
    midnight = 13_228_617_600_000_000
    assert to_browser_time(date(2020, 3, 14)) == midnight
    assert to_browser_time(datetime(2020, 3, 13, 23, 59, 59, 999_999)) == midnight - 1
    assert to_browser_time(datetime.fromisoformat("2020-03-14T02:00+02:00")) == midnight


def test_time_range_includes_start_and_excludes_end(spark, tables):
    boundaries = [
        to_webkit_timestamp(day) + offset
        for day in ("2020-03-14", "2020-03-21")
        for offset in (-1, 0)
    ]
    data_dir = tables(
        urls=[(1, "//a", 9)], visits=[(i, 1, ts) for i, ts in enumerate(boundaries)]
    )
    visits_df = browsing.visit_log(
        spark, data_dir, start=browsing.WEEK_START, end=browsing.WEEK_END
    )
    assert sorted(to_tuples(visits_df)) == [
        (1, "//a", 9, "2020-03-14 00:00:00"),
        (2, "//a", 9, "2020-03-20 23:59:59"),
    ]


def test_out_of_range_timestamps_format_as_null(spark, tables):
    max_ts = to_webkit_timestamp("9999-12-31 23:59:59.999999")
    expected = {
        -1: None,
        0: "1601-01-01 00:00:00",
        max_ts: "9999-12-31 23:59:59",
        max_ts + 1: None,
    }
    data_dir = tables(urls=[(1, None, 0)], visits=[(ts, 1, ts) for ts in expected])
    assert (
        dict(
            to_tuples(
                browsing.visit_log(spark, data_dir).select("visit_id", "visited_at")
            )
        )
        == expected
    )


def test_top_domains_breaks_ties_by_domain_descending_nulls_last(spark, tables):
    urls = [
        (1, "//a", 0),
        (2, "//b", 0),
        (3, "none", 0),
        (4, "///", 0),
        (5, "//www.a", 0),
    ]
    url_ids = [1, 2, 3, 4, 5, 99]
    data_dir = tables(
        urls=urls,
        visits=[
            (url_id, url_id, to_webkit_timestamp("2021-06-01")) for url_id in url_ids
        ],
    )
    top_df = browsing.top_domains(
        spark, data_dir, start=date(2021, 6, 1), end=date(2021, 6, 2)
    )
    assert to_tuples(top_df) == [(1, "a", 2), (2, "b", 1), (3, "", 1), (4, None, 1)]


def test_top_domains_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = get_query_plan(browsing.top_domains(spark, sample_data))
    assert f"GreaterThanOrEqual(visit_time,{to_webkit_timestamp('2020-03-14')})" in plan
    assert "ReadSchema: struct<url:bigint,visit_time:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,url:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_session_ends_only_when_gap_exceeds_thirty_minutes(spark, tables):
    visit_times = ["10:10:00", "10:40:00.9", "10:40:00.9", "11:10:01", "11:29:59"]
    visits = [
        (i, 1 + i % 2, to_webkit_timestamp(f"2020-03-01 {time}"))
        for i, time in enumerate(visit_times)
    ]
    data_dir = tables(urls=[(1, "about:blank", 0), (2, None, 0)], visits=visits)
    assert sorted(to_tuples(browsing.domain_sessions(spark, data_dir))) == [
        (None, datetime(2020, 3, 1, 10, 10), 1800, 3, 1),
        (None, datetime(2020, 3, 1, 11, 10, 1), 1198, 2, 1),
    ]
