"""Map jobs to the names of the SQL specifications that define their expected output."""

from swipewatch import jobs

STREAMING_JOBS = {
    jobs.prediction_job: "arriving_payment_predictions",
    jobs.scoring_to_statistics_job: "scored_statistics",
    jobs.stream_alert_decision_join: "alert_decisions",
    jobs.stream_daily_metrics: "streamed_daily_metrics",
    jobs.stream_deduplication: "unique_transactions",
    jobs.stream_history_ingest: "ingested_history",
    jobs.stream_ingest_health: "ingest_health",
    jobs.stream_location_sliding_metrics: "location_windows",
    jobs.stream_scoring_job: "scored_transactions",
    jobs.stream_spending_sessions: "spending_sessions",
    jobs.stream_trailing_rule_scores: "trailing_rule_scores",
    jobs.stream_user_activity_daily: "streamed_user_activity",
    jobs.stream_velocity_alerts: "velocity_alerts",
}
