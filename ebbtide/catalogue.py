"""Registry of CLI jobs, in the order they appear in the help text."""

from ebbtide.plans import (
    deliveries,
    end_to_end,
    experiments,
    extract,
    feature_reports,
    features,
    model_reports,
    modelling,
    player_reports,
    preparation,
    samples,
    schedule,
    snapshots,
    upkeep,
    warehouse,
)
from ebbtide.streaming import jobs as streams

JOBS = (
    extract.load_staging,
    extract.build_sample,
    extract.build_profiles,
    extract.daily_payments,
    extract.daily_reports,
    extract.daily_abuser_sessions,
    extract.daily_logins,
    extract.daily_pings,
    extract.daily_match_stats,
    extract.daily_shop_spend,
    extract.append_days,
    extract.append_to_staging,
    extract.truncate_and_reload,
    schedule.extract_for_today,
    schedule.scheduled_extract,
    samples.build_sample_with_non_payers,
    samples.sample_funnel,
    samples.stale_label_audit,
    samples.backfill_monthly_samples,
    samples.daily_max_level,
    samples.latest_record_per_user,
    samples.profile_at_anchor,
    warehouse.warehouse_query,
    warehouse.export_table_csv,
    warehouse.audit_source_tables,
    warehouse.late_arrival_profile,
    warehouse.daily_volume_check,
    warehouse.approx_table_audit,
    warehouse.approx_ping_quantiles,
    upkeep.upsert_daily_match_stats,
    upkeep.merge_account_logins,
    deliveries.check_delivery,
    deliveries.read_export_files,
    deliveries.validate_export_files,
    deliveries.source_coverage,
    features.build_raw_dataset,
    features.build_raw_dataset_train,
    features.build_raw_dataset_test,
    features.lookback_means_custom_windows,
    features.warehouse_feature_table,
    features.current_player_features,
    features.rolling_lookback_features,
    snapshots.snapshot_training_set,
    preparation.clean_file,
    preparation.prepare_dataset,
    preparation.build_model_input,
    preparation.cleaning_statistics,
    preparation.approx_cleaning_statistics,
    preparation.clean_with_training_statistics,
    preparation.train_validation_split,
    preparation.smote_oversample,
    preparation.approx_churner_neighbours,
    preparation.standard_scale,
    feature_reports.threshold_rule_f1,
    feature_reports.feature_profile_by_label,
    feature_reports.feature_auc_ranking,
    feature_reports.feature_correlations,
    feature_reports.feature_drift,
    feature_reports.logistic_churn_baseline,
    modelling.train_on_file,
    modelling.score_file,
    modelling.train_churn_model,
    modelling.score_players,
    model_reports.tune_threshold,
    model_reports.feature_importance,
    model_reports.score_lift_deciles,
    model_reports.calibrate_scores,
    model_reports.revenue_at_risk,
    model_reports.explain_predictions,
    experiments.cross_validate_model,
    experiments.tune_model_settings,
    experiments.tune_oversampling_ratio,
    experiments.backward_feature_elimination,
    experiments.source_ablation,
    experiments.backtest_model,
    end_to_end.warehouse_to_predictions,
    player_reports.churn_rate_by_segment,
    player_reports.activity_before_anchor,
    player_reports.weekly_retention,
    player_reports.player_survival,
    player_reports.return_after_absence,
    player_reports.approx_rolling_active_players,
    player_reports.play_groups,
    player_reports.player_segments,
    streams.follow_logins,
    streams.follow_pings,
    streams.follow_match_stats,
    streams.follow_abuser_sessions,
    streams.follow_spend,
    streams.follow_personal_records,
    streams.follow_match_features,
    streams.follow_inactivity,
    streams.follow_deliveries,
    streams.follow_players_to_score,
)
