"""Shape of the physical plans that the library's scale relies on."""

from __future__ import annotations

import pytest

from editpulse.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_filter_and_pruning_reach_the_scan(spark, sf001):
    p = plan(reports.edits_per_channel(spark, sf001))
    assert "StringContains(line,PRIV)" in p
    assert "ReadSchema: struct<ts:timestamp,line:string>" in p
    # Only the edition is extracted: one field pattern, not six.
    assert p.count("wikipedia") == 1 and "http" not in p


def test_filter_on_a_parsed_field_does_not_repeat_the_parse(spark, sf001):
    p = plan(reports.keep_channels(spark, sf001))
    assert p.count("wikipedia") == 1
    assert "CollectMetrics" in p


@pytest.mark.parametrize("module,name", [
    (reports, "edits_per_channel"), (reports, "sliding_hottest_topic"), (reports, "hottest_word"),
    (reports, "heavy_editor_count"), (reports, "top_topics_per_channel"),
    (reports, "editor_sessions"), (reports, "daily_channel_summary"),
    (reports, "late_rows_report"), (reports, "edit_rate_anomalies"),
    ])
def test_analytics_run_without_python(spark, sf001, module, name):
    p = plan(getattr(module, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_top_n_limits_each_group_before_the_shuffle(spark, sf001):
    p = plan(reports.top_editors_per_channel(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_sessions_aggregate_edits_before_any_session_sort(spark, sf001):
    p = plan(reports.editor_sessions(spark, sf001))
    # Edits are aggregated per editor and stretch of time; only those few rows
    # are sorted into sessions.
    assert p.count("MergingSessions") == 1
    assert p.find("MergingSessions") < p.find("partial_collect_set(channel")


def test_lines_do_not_pass_through_the_lateness_sort(spark, sf001):
    p = plan(reports.late_rows_report(spark, sf001))
    assert all("line" not in row for row in p.splitlines() if " Window [" in row)


def test_merge_reads_only_the_touched_blocks(spark, tmp_path):
    from editpulse.streaming.feed_jobs import RECEIPT_BLOCK, merge_receipts, read_clean_feed
    rows = [(i * RECEIPT_BLOCK, None, str(i)) for i in range(5)]
    table = str(tmp_path / "clean")
    merge_receipts(spark.createDataFrame(rows, "recv_id long, ts timestamp, line string"), table, "a")
    # A block in between that no reader may open: made up for this test.
    for file in (tmp_path / "clean").glob("part=a/recv_block=2/*.parquet"):
        file.write_bytes(b"broken")
    far = [(1, None, "new"), (0, None, "again"), (4 * RECEIPT_BLOCK, None, "again")]
    merge_receipts(spark.createDataFrame(far, "recv_id long, ts timestamp, line string"), table, "b")
    got = read_clean_feed(spark, table).where("recv_block != 2").select("recv_id").collect()
    assert sorted(r[0] // RECEIPT_BLOCK for r in got) == [0, 0, 1, 3, 4]


@pytest.mark.parametrize("name", ["sliding_quietest_channel", "sliding_hottest_topic"])
def test_sliding_counts_use_panes(spark, sf001, name):
    p = plan(getattr(reports, name)(spark, sf001))
    # Edits are first counted per pane; only those counts are copied into the
    # overlapping windows, so the Expand sits above the lowest aggregate.
    assert "Expand" in p and p.rfind("Expand") < p.rfind("HashAggregate")


def test_partition_sizing_scales_with_input():
    from editpulse.session import sized_for
    small, large = sized_for(1 << 30), sized_for(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 409_600
    assert int(sized_for(10 << 40)["spark.sql.shuffle.partitions"]) == 40_960
