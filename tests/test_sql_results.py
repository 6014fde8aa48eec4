"""Every job with a SQL statement of its result equals that SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import cells, changes, cities, records, streams, visits, windows, words
from tests.oracle import assert_same

CASES = [
    (words.word_count_job, words.WORD_COUNT_SQL),
    (words.word_count_nonempty, words.NONEMPTY_WORD_COUNT_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_line_frequency, words.WORD_LINE_FREQUENCY_SQL),
    (words.file_token_stats, words.FILE_TOKEN_STATS_SQL),
    (cities.delimited_parse, cities.PARSED_CITY_LINES_SQL),
    (cities.city_line_rejects, cities.REJECTED_CITY_LINES_SQL),
    (cities.rows_to_cells, cities.CITY_CELLS_SQL),
    (cities.city_load_upsert, cities.CITY_TABLE_SQL),
    (cities.city_positions_current, cities.CURRENT_CITY_POSITIONS_SQL),
    (cities.city_load_diff, cities.CITY_LOAD_CHANGES_SQL),
    (cities.city_load_quality, cities.LOAD_QUALITY_SQL),
    (cells.cell_current_state, cells.CURRENT_CELLS_SQL),
    (cells.cell_rows_incomplete, cells.INCOMPLETE_ROWS_SQL),
    (changes.change_documents, changes.CHANGE_DOCUMENTS_SQL),
    (changes.change_rejects, changes.CHANGE_REJECTS_SQL),
    (changes.document_upsert, changes.DOCUMENT_INDEX_SQL),
    (changes.document_upsert_lossless, changes.POSITION_KEYED_DOCUMENTS_SQL),
    (changes.change_id_collisions, changes.ID_COLLISIONS_SQL),
    (changes.change_op_counts, changes.HOURLY_OP_COUNTS_SQL),
    (changes.change_replay_snapshot, changes.REPLAYED_TABLE_SQL),
    (changes.user_info_validity, changes.VALIDITY_PERIODS_SQL),
    (changes.visit_class_activity, changes.CLASS_ACTIVITY_SQL),
    (changes.change_index_erasure, changes.INDEX_WITHOUT_DELETED_SQL),
    (changes.change_feed_lag, changes.FEED_LAG_SQL),
    (records.record_dedup, records.DISTINCT_MESSAGE_RECORDS_SQL),
    (records.partition_offset_ranges, records.PARTITION_OFFSET_RANGES_SQL),
    (records.late_message_report, records.LATE_MESSAGES_SQL),
    (visits.visit_dedup, visits.DISTINCT_VISITS_SQL),
    (visits.anchor_next_steps, visits.ANCHOR_NEXT_STEPS_SQL),
    (visits.anchor_next_steps_global, visits.GLOBAL_ANCHOR_NEXT_STEPS_SQL),
    (visits.anchor_steps_in_order, visits.ANCHOR_STEPS_IN_ORDER_SQL),
    (visits.visit_sessions, visits.VISIT_SESSIONS_SQL),
    (visits.anchor_path_counts, visits.ANCHOR_PATH_COUNTS_SQL),
    (visits.anchor_forward_frame, visits.ANCHOR_FORWARD_FRAMES_SQL),
    (visits.anchor_frame_stats, visits.ANCHOR_FRAME_STATS_SQL),
    (visits.url_cost_totals, visits.URL_COST_TOTALS_SQL),
    (visits.late_visits_daily, visits.LATE_VISITS_DAILY_SQL),
    (windows.window_message_counts, windows.WINDOW_MESSAGE_COUNTS_SQL),
    (windows.tumbling_message_counts, windows.TUMBLING_MESSAGE_COUNTS_SQL),
    (streams.topic_tail, streams.CHANGE_TOPIC_ENVELOPES_SQL),
    (streams.change_index_job, streams.CHANGE_INDEX_SQL),
    (streams.change_index_requests, streams.INDEX_REQUESTS_SQL),
    (streams.stream_record_dedup, records.DISTINCT_MESSAGE_RECORDS_SQL),
    (streams.city_stream_upsert, cities.CITY_TABLE_SQL),
    (streams.stream_word_count, words.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql)
