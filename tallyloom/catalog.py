"""Catalogue of the named queries: each maps to ``(function, expected_sql)``.

Every function takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.  ``expected_sql`` is a DuckDB statement of
the same result over the same tables, or None where the result is approximate,
randomised or needs Spark's AES.  The command line (``python -m tallyloom``) and the tests
use this catalogue.
"""

from __future__ import annotations

from tallyloom.plans import calls, graph, listens, patients, records, text, weather
from tallyloom.plans import learning, streams

QUERIES = {
    # text
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "word_length_histogram": (text.word_length_histogram, text.WORD_LENGTH_HISTOGRAM_SQL),
    "word_length_histogram_utf16": (text.word_length_histogram_utf16, text.WORD_LENGTH_HISTOGRAM_UTF16_SQL),
    "corpus_tokens": (text.corpus_tokens, text.CORPUS_TOKENS_SQL),
    "word_count_per_file": (text.word_count_per_file, text.WORD_COUNT_PER_FILE_SQL),
    "word_count_case_folded": (text.word_count_case_folded, text.WORD_COUNT_CASE_FOLDED_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "vocabulary_size": (text.vocabulary_size, text.VOCABULARY_SIZE_SQL),
    "approx_vocabulary_size": (text.approx_vocabulary_size, None),
    "heavy_hitter_words": (text.heavy_hitter_words, text.HEAVY_HITTER_WORDS_SQL),
    "documents_word_count": (text.documents_word_count, text.DOCUMENTS_WORD_COUNT_SQL),
    "documents_word_length_histogram": (text.documents_word_length_histogram,
                                        text.DOCUMENTS_WORD_LENGTH_HISTOGRAM_SQL),
    "file_keywords": (text.file_keywords, text.FILE_KEYWORDS_SQL),
    "inverted_index": (text.inverted_index, text.INVERTED_INDEX_SQL),
    "word_collocations": (text.word_collocations, text.WORD_COLLOCATIONS_SQL),
    "misspelled_words": (text.misspelled_words, None),
    "word_count_stream": (streams.word_count_stream, text.WORD_COUNT_SQL),
    # salaries, temperatures, patents
    "average_salary": (records.average_salary, records.AVERAGE_SALARY_SQL),
    "salary_category_stats": (records.salary_category_stats, records.SALARY_CATEGORY_STATS_SQL),
    "salary_quarantine": (records.salary_quarantine, records.SALARY_QUARANTINE_SQL),
    "salary_conflicts": (records.salary_conflicts, records.SALARY_CONFLICTS_SQL),
    "average_salary_clean": (records.average_salary_clean, records.AVERAGE_SALARY_CLEAN_SQL),
    "approx_salary_quantiles": (records.approx_salary_quantiles, None),
    "max_temperature": (records.max_temperature, records.MAX_TEMPERATURE_SQL),
    "yearly_temperature_summary": (records.yearly_temperature_summary, records.YEARLY_TEMPERATURE_SUMMARY_SQL),
    "subpatent_count": (records.subpatent_count, records.SUBPATENT_COUNT_SQL),
    "distinct_subpatents": (records.distinct_subpatents, records.DISTINCT_SUBPATENTS_SQL),
    "top_patents": (records.top_patents, records.TOP_PATENTS_SQL),
    "subpatent_count_histogram": (records.subpatent_count_histogram, records.SUBPATENT_COUNT_HISTOGRAM_SQL),
    # listening log
    "salary_outliers": (records.salary_outliers, records.SALARY_OUTLIERS_SQL),
    "yearly_temperature_anomaly": (records.yearly_temperature_anomaly, records.YEARLY_TEMPERATURE_ANOMALY_SQL),
    "track_plays": (listens.track_plays, listens.TRACK_PLAYS_SQL),
    "track_shares": (listens.track_shares, listens.TRACK_SHARES_SQL),
    "track_radio_plays": (listens.track_radio_plays, listens.TRACK_RADIO_PLAYS_SQL),
    "track_radio_skips": (listens.track_radio_skips, listens.TRACK_RADIO_SKIPS_SQL),
    "track_unique_listeners": (listens.track_unique_listeners, listens.TRACK_UNIQUE_LISTENERS_SQL),
    "track_listening_summary": (listens.track_listening_summary, listens.TRACK_LISTENING_SUMMARY_SQL),
    "track_skip_rate": (listens.track_skip_rate, listens.TRACK_SKIP_RATE_SQL),
    "top_tracks": (listens.top_tracks, listens.TOP_TRACKS_SQL),
    "user_listening_summary": (listens.user_listening_summary, listens.USER_LISTENING_SUMMARY_SQL),
    "daily_listening": (listens.daily_listening, listens.DAILY_LISTENING_SQL),
    "track_daily_plays": (listens.track_daily_plays, listens.TRACK_DAILY_PLAYS_SQL),
    "approx_track_listeners": (listens.approx_track_listeners, None),
    "track_metrics_merge": (listens.track_metrics_merge, listens.TRACK_METRICS_MERGE_SQL),
    "weekly_track_charts": (listens.weekly_track_charts, listens.WEEKLY_TRACK_CHARTS_SQL),
    "listening_sessions": (listens.listening_sessions, listens.LISTENING_SESSIONS_SQL),
    "listener_retention": (listens.listener_retention, listens.LISTENER_RETENTION_SQL),
    "track_affinity": (listens.track_affinity, listens.TRACK_AFFINITY_SQL),
    "track_plays_stream": (streams.track_plays_stream, listens.TRACK_PLAYS_SQL),
    "hourly_track_plays_stream": (streams.hourly_track_plays_stream, streams.HOURLY_TRACK_PLAYS_SQL),
    "listens_dedup_stream": (streams.listens_dedup_stream, streams.LISTENS_DEDUP_SQL),
    "listening_sessions_stream": (streams.listening_sessions_stream, streams.LISTENING_SESSIONS_STREAM_SQL),
    "track_recommendations": (listens.track_recommendations, None),
    "last_radio_play_before_listen": (listens.last_radio_play_before_listen, listens.LAST_RADIO_PLAY_BEFORE_LISTEN_SQL),
    "listening_totals": (listens.listening_totals, None),
    "call_core_numbers": (calls.call_core_numbers, None),
    "skip_prediction": (learning.skip_prediction, None),
    # call records
    "parse_call_log": (calls.parse_call_log, calls.PARSE_CALL_LOG_SQL),
    "call_log_quarantine": (calls.call_log_quarantine, calls.CALL_LOG_QUARANTINE_SQL),
    "long_distance_call_minutes": (calls.long_distance_call_minutes, calls.LONG_DISTANCE_CALL_MINUTES_SQL),
    "heavy_long_distance_callers": (calls.heavy_long_distance_callers, calls.HEAVY_LONG_DISTANCE_CALLERS_SQL),
    "caller_call_summary": (calls.caller_call_summary, calls.CALLER_CALL_SUMMARY_SQL),
    "callee_inbound_minutes": (calls.callee_inbound_minutes, calls.CALLEE_INBOUND_MINUTES_SQL),
    "daily_long_distance_minutes": (calls.daily_long_distance_minutes, calls.DAILY_LONG_DISTANCE_MINUTES_SQL),
    "hourly_call_volume": (calls.hourly_call_volume, calls.HOURLY_CALL_VOLUME_SQL),
    "call_duration_histogram": (calls.call_duration_histogram, calls.CALL_DURATION_HISTOGRAM_SQL),
    "negative_duration_calls": (calls.negative_duration_calls, calls.NEGATIVE_DURATION_CALLS_SQL),
    "top_callers": (calls.top_callers, calls.TOP_CALLERS_SQL),
    "call_graph_components": (calls.call_graph_components, calls.CALL_GRAPH_COMPONENTS_SQL),
    "peak_concurrent_calls": (calls.peak_concurrent_calls, calls.PEAK_CONCURRENT_CALLS_SQL),
    "cloned_number_suspects": (calls.cloned_number_suspects, calls.CLONED_NUMBER_SUSPECTS_SQL),
    "call_graph_pagerank": (calls.call_graph_pagerank, None),
    "call_graph_clustering": (calls.call_graph_clustering, calls.CALL_GRAPH_CLUSTERING_SQL),
    "long_distance_minutes_stream": (streams.long_distance_minutes_stream, streams.LONG_DISTANCE_MINUTES_SQL),
    "approx_distinct_callers_per_day": (calls.approx_distinct_callers_per_day, None),
    "approx_call_duration_quantiles": (calls.approx_call_duration_quantiles, None),
    # graph and matrices
    "graph_edges": (graph.graph_edges, graph.GRAPH_EDGES_SQL),
    "component_count": (graph.component_count, graph.COMPONENT_COUNT_SQL),
    "component_members": (graph.component_members, graph.COMPONENT_MEMBERS_SQL),
    "component_sizes": (graph.component_sizes, graph.COMPONENT_SIZES_SQL),
    "vertex_degrees": (graph.vertex_degrees, graph.VERTEX_DEGREES_SQL),
    "isolated_vertices": (graph.isolated_vertices, graph.ISOLATED_VERTICES_SQL),
    "matrix_sum": (graph.matrix_sum, graph.MATRIX_SUM_SQL),
    "matrix_shapes": (graph.matrix_shapes, graph.MATRIX_SHAPES_SQL),
    "matrix_sum_by_shape": (graph.matrix_sum_by_shape, graph.MATRIX_SUM_BY_SHAPE_SQL),
    # patients
    "matrix_times_transpose": (graph.matrix_times_transpose, graph.MATRIX_TIMES_TRANSPOSE_SQL),
    "patient_records_clean": (patients.patient_records_clean, patients.PATIENT_RECORDS_CLEAN_SQL),
    "shift_mask_patients": (patients.shift_mask_patients, patients.SHIFT_MASK_PATIENTS_SQL),
    "shift_unmask_patients": (patients.shift_unmask_patients, patients.SHIFT_UNMASK_PATIENTS_SQL),
    "aes_encrypt_patients": (patients.aes_encrypt_patients, None),
    "aes_decrypt_patients": (patients.aes_decrypt_patients, patients.AES_DECRYPT_PATIENTS_SQL),
    "encrypted_disease_counts": (patients.encrypted_disease_counts, None),
    "patient_field_validation": (patients.patient_field_validation, patients.PATIENT_FIELD_VALIDATION_SQL),
    "aes_gcm_encrypt_patients": (patients.aes_gcm_encrypt_patients, None),
    # weather
    "patient_release": (patients.patient_release, patients.PATIENT_RELEASE_SQL),
    "patient_release_report": (patients.patient_release_report, patients.PATIENT_RELEASE_REPORT_SQL),
    "patient_identity_groups": (patients.patient_identity_groups, patients.PATIENT_IDENTITY_GROUPS_SQL),
    "extreme_day_labels": (weather.extreme_day_labels, weather.EXTREME_DAY_LABELS_SQL),
    "station_yearly_extremes": (weather.station_yearly_extremes, weather.STATION_YEARLY_EXTREMES_SQL),
    "extreme_day_counts": (weather.extreme_day_counts, weather.EXTREME_DAY_COUNTS_SQL),
    "longest_hot_streak": (weather.longest_hot_streak, weather.LONGEST_HOT_STREAK_SQL),
    "weather_daily_clean": (weather.weather_daily_clean, weather.WEATHER_DAILY_CLEAN_SQL),
    "station_monthly_precipitation": (weather.station_monthly_precipitation,
                                      weather.STATION_MONTHLY_PRECIPITATION_SQL),
    "weather_quality_report": (weather.weather_quality_report, weather.WEATHER_QUALITY_REPORT_SQL),
    "ambiguous_station_days": (weather.ambiguous_station_days, weather.AMBIGUOUS_STATION_DAYS_SQL),
    "station_daily_series": (weather.station_daily_series, weather.STATION_DAILY_SERIES_SQL),
    "extreme_day_alerts_stream": (streams.extreme_day_alerts_stream, streams.EXTREME_DAY_ALERTS_SQL),
}
