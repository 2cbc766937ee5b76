"""Registry of all jobs. Each job takes a SparkSession and the input location and returns a DataFrame."""

from swipewatch.plans.alerts.accuracy import (
    alert_score_calibration,
    alert_threshold_sweep,
    rule_score_evaluation,
)
from swipewatch.plans.alerts.cases import alert_cases
from swipewatch.plans.alerts.context import alert_context
from swipewatch.plans.alerts.handoff import alert_handoff_audit
from swipewatch.plans.alerts.merge import alert_table_merge
from swipewatch.plans.features.drift import input_drift_report
from swipewatch.plans.features.encoding import (
    category_index,
    model_input_vectors,
    standardized_features,
)
from swipewatch.plans.features.known_fraud import known_fraud_features
from swipewatch.plans.features.parity import feature_parity_report
from swipewatch.plans.features.store import feature_store_job, feature_store_refresh
from swipewatch.plans.features.views import (
    history_enrichment,
    point_in_time_merchant_features,
    previous_transaction_features,
    rolling_variety,
    serving_features,
)
from swipewatch.plans.history.labels import confirmed_label_backfill
from swipewatch.plans.history.merchants import merchant_name_consolidation
from swipewatch.plans.history.quality import (
    history_copy_reconciliation,
    history_quality_report,
)
from swipewatch.plans.history.recent import (
    latest_day_transactions,
    latest_user_transactions,
)
from swipewatch.plans.history.repair import history_copy_repair
from swipewatch.plans.ingestion.day_buckets import day_bucket_load
from swipewatch.plans.ingestion.decoding import decode_transaction_messages
from swipewatch.plans.ingestion.resends import conflicting_resends
from swipewatch.plans.learning.backtest import walk_forward_backtest
from swipewatch.plans.learning.training import (
    classifier_comparison,
    feature_importance,
    model_threshold_sweep,
    model_training_job,
    model_tuning_job,
    train_on_feature_table,
    train_test_split,
)
from swipewatch.plans.learning.unsupervised import (
    transaction_anomaly_scores,
    user_spending_segments,
)
from swipewatch.plans.patterns.amounts import split_payments, unbacked_refunds
from swipewatch.plans.patterns.cards import (
    card_testing_bursts,
    duplicate_charges,
    rapid_location_changes,
)
from swipewatch.plans.patterns.merchants import (
    common_purchase_points,
    merchant_fraud_spikes,
)
from swipewatch.plans.patterns.networks import (
    flagged_dense_core,
    fraud_rings,
    fraud_risk_propagation,
)
from swipewatch.plans.prediction.explanations import alert_explanations
from swipewatch.plans.prediction.jobs import (
    batch_model_prediction_job,
    batch_rule_prediction_job,
    prediction_job,
    stream_model_prediction_job,
)
from swipewatch.plans.prediction.portable import portable_model_job
from swipewatch.plans.prediction.retraining import retrain_and_compare_job
from swipewatch.plans.profiles.habits import usual_habits_refresh
from swipewatch.plans.profiles.versions import (
    profile_as_of_transaction,
    user_profile_upsert,
)
from swipewatch.plans.review.backlog import review_backlog_daily
from swipewatch.plans.review.maturity import label_maturity_report
from swipewatch.plans.review.queue import review_decision_merge, review_queue_load
from swipewatch.plans.review.worklist import review_worklist
from swipewatch.plans.statistics.daily import (
    location_metrics_daily,
    merchant_metrics_daily,
    user_activity_daily,
)
from swipewatch.plans.statistics.estimates import (
    approx_amount_percentiles,
    approx_merchant_statistics,
    approx_trailing_active_users,
)
from swipewatch.plans.statistics.losses import fraud_loss_by_segment
from swipewatch.plans.statistics.pairs import user_merchant_statistics_refresh
from swipewatch.plans.statistics.restatement import daily_metrics_restatement
from swipewatch.plans.statistics.totals import (
    batch_statistics_job,
    scored_statistics_job,
)
from swipewatch.streaming.decisions import stream_alert_decision_join
from swipewatch.streaming.deduplication import stream_deduplication
from swipewatch.streaming.ingest import (
    approx_heavy_hitters,
    stream_history_ingest,
    stream_ingest_health,
)
from swipewatch.streaming.metrics import (
    stream_daily_metrics,
    stream_location_sliding_metrics,
    stream_user_activity_daily,
)
from swipewatch.streaming.recent_activity import (
    stream_trailing_rule_scores,
    stream_velocity_alerts,
)
from swipewatch.streaming.rollover import stream_model_rollover, stream_scoring_log
from swipewatch.streaming.scoring import (
    alert_messages,
    scoring_to_statistics_job,
    stream_model_scoring_job,
    stream_scoring_job,
)
from swipewatch.streaming.sessions import stream_spending_sessions

JOBS = (
    alert_cases,
    alert_context,
    alert_explanations,
    alert_handoff_audit,
    alert_messages,
    alert_score_calibration,
    alert_table_merge,
    alert_threshold_sweep,
    approx_amount_percentiles,
    approx_heavy_hitters,
    approx_merchant_statistics,
    approx_trailing_active_users,
    batch_model_prediction_job,
    batch_rule_prediction_job,
    batch_statistics_job,
    card_testing_bursts,
    category_index,
    classifier_comparison,
    common_purchase_points,
    confirmed_label_backfill,
    conflicting_resends,
    daily_metrics_restatement,
    day_bucket_load,
    decode_transaction_messages,
    duplicate_charges,
    feature_importance,
    feature_parity_report,
    feature_store_job,
    feature_store_refresh,
    flagged_dense_core,
    fraud_loss_by_segment,
    fraud_rings,
    fraud_risk_propagation,
    history_copy_reconciliation,
    history_copy_repair,
    history_enrichment,
    history_quality_report,
    input_drift_report,
    known_fraud_features,
    label_maturity_report,
    latest_day_transactions,
    latest_user_transactions,
    location_metrics_daily,
    merchant_fraud_spikes,
    merchant_metrics_daily,
    merchant_name_consolidation,
    model_input_vectors,
    model_threshold_sweep,
    model_training_job,
    model_tuning_job,
    point_in_time_merchant_features,
    portable_model_job,
    prediction_job,
    previous_transaction_features,
    profile_as_of_transaction,
    rapid_location_changes,
    retrain_and_compare_job,
    review_backlog_daily,
    review_decision_merge,
    review_queue_load,
    review_worklist,
    rolling_variety,
    rule_score_evaluation,
    scored_statistics_job,
    scoring_to_statistics_job,
    serving_features,
    split_payments,
    standardized_features,
    stream_alert_decision_join,
    stream_daily_metrics,
    stream_deduplication,
    stream_history_ingest,
    stream_ingest_health,
    stream_location_sliding_metrics,
    stream_model_prediction_job,
    stream_model_rollover,
    stream_model_scoring_job,
    stream_scoring_job,
    stream_scoring_log,
    stream_spending_sessions,
    stream_trailing_rule_scores,
    stream_user_activity_daily,
    stream_velocity_alerts,
    train_on_feature_table,
    train_test_split,
    transaction_anomaly_scores,
    unbacked_refunds,
    user_activity_daily,
    user_merchant_statistics_refresh,
    user_profile_upsert,
    user_spending_segments,
    usual_habits_refresh,
    walk_forward_backtest,
)
