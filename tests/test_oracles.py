"""Every job with a SQL statement of its result, against DuckDB at sf0.01."""

import os

import pytest
from oracle import assert_same

from tidemark.jobs import monitoring as M
from tidemark.jobs import monitoring_sql as MS
from tidemark.jobs import pairs as P
from tidemark.jobs import pairs_sql as PS
from tidemark.jobs import readings as R
from tidemark.jobs import readings_sql as RS
from tidemark.jobs import reports as REP
from tidemark.jobs import tokens as T
from tidemark.jobs import tokens_sql as TS
from tidemark.jobs import words as W
from tidemark.jobs import words_sql as WS

CASES = [
    (R.parse_readings, RS.PARSED_READINGS_SQL),
    (R.reading_rejects, RS.REJECTED_READINGS_SQL),
    (R.parse_quality_by_hour, RS.READING_OUTCOMES_BY_HOUR_SQL),
    (R.watermark_per_record, RS.SHARED_WATERMARK_SQL),
    (R.tumbling_windows, RS.ON_TIME_TUMBLING_WINDOWS_SQL),
    (R.tumbling_windows_batch, RS.ALL_TUMBLING_WINDOWS_SQL),
    (R.sliding_windows, RS.ON_TIME_SLIDING_WINDOWS_SQL),
    (R.sliding_windows_batch, RS.ALL_SLIDING_WINDOWS_SQL),
    (R.session_windows_batch, RS.BATCH_SESSIONS_SQL),
    (R.session_stats_by_key, RS.SESSION_STATS_BY_KEY_SQL),
    (R.late_data_windows, RS.LATE_DATA_WINDOWS_SQL),
    (R.late_readings, RS.LATE_READINGS_SQL),
    (R.late_counts_by_key, RS.LATE_COUNTS_BY_KEY_SQL),
    (R.late_events_by_window, RS.LATE_EVENTS_BY_WINDOW_SQL),
    (R.window_restatement, RS.WINDOW_RESTATEMENT_SQL),
    (R.late_rate_by_hour, RS.LATE_RATE_BY_HOUR_SQL),
    (R.shared_watermark_cost, RS.SHARED_VS_OWN_WATERMARK_SQL),
    (R.watermark_delay_sweep, RS.WATERMARK_DELAY_SWEEP_SQL),
    (R.sliding_delay_sweep, RS.SLIDING_DELAY_SWEEP_SQL),
    (R.delay_recommendation, RS.DELAY_RECOMMENDATION_SQL),
    (R.lateness_histogram, RS.LATENESS_HISTOGRAM_SQL),
    (R.reading_key_totals, RS.READING_KEY_TOTALS_SQL),
    (R.result_sink_preview, RS.ON_TIME_TUMBLING_WINDOWS_SQL),
    (M.silence_alerts, MS.SILENCE_ALERTS_SQL),
    (M.value_spikes, MS.VALUE_SPIKES_SQL),
    (M.device_readings_joined, MS.DEVICE_READINGS_JOINED_SQL),
    (M.late_data_repair, MS.LATE_DATA_REPAIR_SQL),
    (M.fast_clock_keys, MS.FAST_CLOCK_KEYS_SQL),
    (M.time_weighted_hourly_average, MS.TIME_WEIGHTED_HOURLY_AVERAGE_SQL),
    (M.window_revisions, MS.WINDOW_REVISIONS_SQL),
    (M.quarantine_replay, MS.QUARANTINE_REPLAY_SQL),
    (M.user_funnel, MS.USER_FUNNEL_SQL),
    (REP.render_windows, RS.WINDOW_TEXT_SQL),
    (REP.late_data_report, RS.LATE_DATA_TEXT_SQL),
    (P.parse_pairs, PS.PARSED_PAIRS_SQL),
    (P.pair_rejects, PS.REJECTED_PAIRS_SQL),
    (P.keyed_running_average, PS.KEYED_RUNNING_AVERAGE_SQL),
    (P.running_average_final, PS.FINAL_KEYED_AVERAGE_SQL),
    (P.render_running_average, PS.RUNNING_AVERAGE_TEXT_SQL),
    (T.side_output_routing, TS.ROUTED_TOKENS_SQL),
    (T.route_counts, TS.ROUTE_COUNTS_SQL),
    (T.render_routes, TS.ROUTE_TEXT_SQL),
    (W.word_count_final, WS.FINAL_WORD_COUNTS_SQL),
    (W.word_count_rolling, WS.ROLLING_WORD_COUNTS_SQL),
    (W.render_word_counts, WS.WORD_COUNT_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same(job(spark, folder), folder, sql)
