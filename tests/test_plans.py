"""Physical plans: no Python in built-in operators, partitioned windows, pushed filters."""

from __future__ import annotations

import re

import pytest

from tessera.plans import cells, changes, cities, records, visits, windows, words

BATCH_JOBS = [
    words.word_count_nonempty, words.word_count_by_file, words.line_tokens, words.top_words,
    words.word_line_frequency, words.file_token_stats, words.approx_distinct_words,
    cities.delimited_parse, cities.city_line_rejects, cities.rows_to_cells, cities.city_positions_current,
    cities.city_load_diff, cities.city_load_quality, cells.cell_current_state, cells.score_table_scan, cells.score_table_preview,
    cells.cell_row_maps, cells.cell_rows_incomplete, cells.score_versions, cells.dir_score_summary,
    changes.change_documents, changes.change_rejects, changes.document_upsert_lossless,
    changes.change_id_collisions, changes.change_op_counts, changes.change_unwrap,
    changes.change_replay_snapshot, changes.user_change_history, changes.change_feed_lag, records.record_envelope,
    records.record_dedup, records.partition_offset_ranges, records.late_message_report,
    visits.visit_dedup, visits.anchor_next_steps, visits.anchor_next_steps_global, visits.anchor_path_counts,
    visits.anchor_forward_frame, visits.anchor_frame_stats, visits.url_cost_totals,
    visits.approx_url_cost_quantiles, visits.late_visits_daily, windows.window_message_counts,
    windows.tumbling_message_counts, windows.approx_devices_per_window, windows.window_fold,
    windows.keyed_window_fold,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_runs_in_the_jvm_with_partitioned_windows(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)
    for line in plan.splitlines():
        if "Window [" not in line or job is words.top_words:
            continue
        # Every analytic window is partitioned; only the top-k ranks its twenty rows alone.
        # Spark prints "Window [exprs], [partition], [order]" and omits empty lists.
        tail = re.split(r" AS [^\s\]]+\], ", line)[-1]
        groups = re.findall(r"\[([^\[\]]*)\]", tail)
        partitioned = any(g and "ASC" not in g and "DESC" not in g for g in groups)
        # One sequence over all rows is a single key: below MIN_HOT_ROWS rows it is one
        # window; above, it is chunked and only per-chunk tables are windowed whole.
        single_sequence = job is visits.anchor_next_steps_global
        assert partitioned or single_sequence, line


def test_heavy_hitters_use_bounded_python_summaries(spark, sf001):
    assert "MapInPandas" in plan_of(words.approx_top_words(spark, sf001))


@pytest.mark.parametrize("job,filters", [
    (cells.score_table_scan, ["EqualTo(family,uds)", "In(qualifier"]),
    (cells.score_versions, ["EqualTo(family,uds)", "EqualTo(qualifier,score)"]),
    (windows.window_fold, ["EqualTo(topic,notice.v1)"]),
])
def test_filters_reach_the_scan(spark, sf001, job, filters):
    plan = plan_of(job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for f in filters:
        assert any(f in s for s in scans), f


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(visits.url_cost_totals(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "received_at" not in scan and "tag" not in scan


def test_top_words_takes_ordered_limit(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(words.top_words(spark, sf001))


def test_single_sequence_is_chunked_above_the_threshold(spark, sf001):
    from tessera.operators import visits as visit_ops

    v = spark.read.parquet(f"{sf001}/visit_log.parquet")
    plan = plan_of(visit_ops.next_steps(v, per_user=False, min_hot_rows=1000, target_rows=2000))
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "_l1_url" in line]
    assert row_windows and all("], [chunk" in line for line in row_windows)


def test_late_message_report_reads_its_table_once(spark, sf001):
    report = records.late_message_report(spark, sf001)
    report.collect()  # shuffles are shared as the query runs
    final = plan_of(report).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
