"""The jobs and reports, by name.

Every entry takes (spark, tables_dir) -- a folder of exported tables named
``<table>.parquet`` -- and returns its result as a DataFrame; jobs that write
(replicas, snapshots, scores, streams) write below the session's shared folder and
return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import (associations, events, generate, models, moderation, prices, recommendations,
                           recommender, search, sessions, survey, survey_reports, topic)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # survey flow
    "score_cohort": survey.score_cohort_job,
    "prepare_survey": survey.prepare_survey_job,
    "export_survey_snapshot": survey.export_survey_snapshot_job,
    "daily_snapshot_and_score": survey.daily_snapshot_and_score_job,
    "survey_end_to_end": survey.survey_end_to_end_job,
    "survey_invalid_answer_times": survey.survey_invalid_answer_times,
    # survey reports and models
    "survey_answer_distribution": survey_reports.survey_answer_distribution,
    "treatment_rate_by_country": survey_reports.treatment_rate_by_country,
    "score_by_segment": survey_reports.score_by_segment,
    "score_quantiles_approx": survey_reports.score_quantiles_approx,
    "survey_daily_responses": survey_reports.survey_daily_responses,
    "staged_survey_quarantine": survey_reports.staged_survey_quarantine,
    "survey_validation_report": survey_reports.survey_validation_report,
    "survey_duplicate_answers": survey_reports.survey_duplicate_answers,
    "survey_duplicate_lines": survey_reports.survey_duplicate_lines,
    "cohort_score_distribution": survey_reports.cohort_score_distribution,
    "treatment_naive_bayes": models.treatment_naive_bayes,
    "survey_answer_associations": associations.survey_answer_associations,
    "survey_wave_comparison": associations.survey_wave_comparison,
    "scorecard_weights_fit": models.scorecard_weights_fit,
    # survey topic
    "publish_survey_topic": topic.publish_survey_topic,
    "drain_survey_topic": topic.drain_survey_topic,
    "publish_drain_roundtrip": topic.publish_drain_roundtrip,
    "parse_topic_payloads": topic.parse_topic_payloads,
    "topic_latest_per_id": topic.topic_latest_per_id,
    "drain_topic_distinct": topic.drain_topic_distinct,
    "stream_score_cohort": topic.stream_score_cohort,
    "topic_partition_summary": topic.topic_partition_summary,
    "seed_collections": generate.seed_like_existing,
    # shop reports
    "price_latest_change": prices.price_latest_change,
    "price_change_summary": prices.price_change_summary,
    "flatten_price_changes": prices.flatten_price_changes,
    "price_validity_periods": prices.price_validity_periods,
    "latest_recommendations_per_user": recommendations.latest_recommendations_per_user,
    "recommend_products": recommender.recommend_products,
    "recommendation_product_popularity": recommendations.recommendation_product_popularity,
    "recommendation_coverage": recommendations.recommendation_coverage,
    "recommended_then_reviewed": recommendations.recommended_then_reviewed,
    "user_product_components": recommendations.user_product_components,
    "product_rating_summary": moderation.product_rating_summary,
    "flag_code_counts": moderation.flag_code_counts,
    "blocked_rate_by_rating": moderation.blocked_rate_by_rating,
    "moderation_backlog_daily": moderation.moderation_backlog_daily,
    "review_block_classifier": models.review_block_classifier,
    "search_zero_result_daily": search.search_zero_result_daily,
    "top_search_filters": search.top_search_filters,
    "search_terms_heavy_hitters_approx": search.search_terms_heavy_hitters_approx,
    "search_then_buy": search.search_then_buy,
    "search_sessionization": search.search_sessionization,
    "user_activity_profile": sessions.user_activity_profile,
    "sessions_by_device_daily": sessions.sessions_by_device_daily,
    "daily_active_users": sessions.daily_active_users,
    "daily_active_users_approx": sessions.daily_active_users_approx,
    "session_duration_quantiles_approx": sessions.session_duration_quantiles_approx,
    "action_funnel": sessions.action_funnel,
    "page_visit_counts": sessions.page_visit_counts,
    "page_transition_counts": sessions.page_transition_counts,
    "page_rank_visits": sessions.page_rank_visits,
    "frequent_page_paths": sessions.frequent_page_paths,
    "heavy_users_top": sessions.heavy_users_top,
    "overlapping_sessions_per_user": sessions.overlapping_sessions_per_user,
    "user_monthly_retention": sessions.user_monthly_retention,
    "kmeans_session_clusters": models.kmeans_session_clusters,
    "device_action_mix": sessions.device_action_mix,
    "hourly_event_counts": events.hourly_event_counts,
    "late_event_report": events.late_event_report,
    "event_window_counts_stream": events.event_window_counts_stream,
}
