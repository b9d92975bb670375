"""Every job of the library by name.

A job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write build their
lake in a fresh folder under the session's checkpoint folder and return a report or a
read-back of what they stored. ``python -m indicata`` runs them from the command line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from indicata.plans import batch, cycles, deliveries, exploration, models, profiling, reports, reprocess, silver, territories, upsert, year_profiles
from indicata.streaming import jobs as stream
from indicata.streaming import newest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # gold views and their reports
    "unit_attainment_view": reports.unit_attainment_view,
    "state_trend_view": reports.state_trend_view,
    "unit_ranking_view": reports.unit_ranking_view,
    "state_target_comparison_view": reports.state_target_comparison_view,
    "unit_trend_view": reports.unit_trend_view,
    "top10_per_state": reports.top10_per_state,
    "state_trend_report": reports.state_trend_report,
    "attainment_status_summary": reports.attainment_status_summary,
    "state_target_report": reports.state_target_report,
    "state_attainment_summary": reports.state_attainment_summary,
    "unit_gap_ranking": reports.unit_gap_ranking,
    "state_municipal_consistency": reports.state_municipal_consistency,
    "state_inequality": territories.state_inequality,
    "target_trajectory": territories.target_trajectory,
    "suspect_result_changes": cycles.suspect_result_changes,
    # audits
    "audit_duplicate_keys": reports.audit_duplicate_keys,
    "audit_required_nulls": reports.audit_required_nulls,
    "audit_code_format": reports.audit_code_format,
    "audit_rate_range": reports.audit_rate_range,
    "audit_ranking_orphans": reports.audit_ranking_orphans,
    "audit_target_path": reports.audit_target_path,
    "revised_result_keys": reports.revised_result_keys,
    # exploration
    "latest_period_rows": exploration.latest_period_rows,
    "territory_target_gap": exploration.territory_target_gap,
    "dedup_by_key": exploration.dedup_by_key,
    "period_pivot_delta": exploration.period_pivot_delta_job,
    "attainment_share": exploration.attainment_share,
    "region_league": exploration.region_league,
    "top_n_states": exploration.top_n_states,
    "batch_risk_bands": exploration.batch_risk_bands,
    "unit_rate_delta": exploration.unit_rate_delta,
    # quality and routing
    "quality_gate_report": batch.quality_gate_report,
    "quality_scorecard": batch.quality_scorecard,
    "row_quality_flags": silver.row_quality_flags,
    "quarantine_reasons": silver.quarantine_reasons,
    "routing_summary": silver.routing_summary,
    "quarantine_reason_counts": silver.quarantine_reason_counts,
    "quarantine_reprocess": reprocess.quarantine_reprocess,
    # lake layers, reruns and catalog
    "bronze_ingest": batch.bronze_ingest_job,
    "silver_refine": batch.silver_refine_job,
    "gold_publish": batch.gold_publish_job,
    "gold_view_counts": batch.gold_view_counts,
    "batch_run": batch.batch_run,
    "partition_counts": batch.partition_counts_job,
    "partition_fingerprint": batch.partition_fingerprint_job,
    "bronze_rerun_check": batch.bronze_rerun_check,
    "silver_rerun_check": batch.silver_rerun_check,
    "gold_rerun_check": batch.gold_rerun_check,
    "catalog_register": batch.catalog_register_job,
    # delivered CSV files
    "csv_typed_scan": deliveries.csv_typed_scan_job,
    "csv_bronze_ingest": deliveries.csv_bronze_ingest_job,
    "csv_folder_load": deliveries.csv_folder_load,
    "delivery_upsert": upsert.delivery_upsert,
    # profiling
    "profile_shape": profiling.profile_shape,
    "profile_periods": profiling.profile_periods,
    "profile_nulls": profiling.profile_nulls,
    "profile_value_counts": profiling.profile_value_counts,
    "profile_distinct": profiling.profile_distinct,
    "profile_describe": profiling.profile_describe,
    "profile_histogram": profiling.profile_histogram,
    "profile_density": profiling.profile_density,
    "profile_box_stats": profiling.profile_box_stats,
    "approx_distinct_units": profiling.approx_distinct_units,
    "approx_rate_quantiles": profiling.approx_rate_quantiles,
    "year_profile_store": year_profiles.year_profile_store,
    # models
    "next_cycle_features": cycles.next_cycle_features,
    "rate_regression": models.rate_regression,
    "target_risk_classifier": models.target_risk_classifier,
    "vulnerability_clustering": models.vulnerability_clustering,
    # stream
    "stream_risk_ingest": stream.stream_risk_ingest,
    "stream_catch_up": stream.stream_catch_up,
    "current_results": stream.current_results,
    "stream_critical_episodes": stream.stream_critical_episodes,
    "stream_newest_measurements": newest.stream_newest_measurements,
    "stream_publish": stream.stream_publish,
    "stream_json_decode": stream.stream_json_decode,
    "stream_risk_distribution": stream.stream_risk_distribution,
    "stream_partition_counts": stream.stream_partition_counts,
    "stream_unparsed_messages": stream.stream_unparsed_messages,
    "stream_batch_risk_compare": stream.stream_batch_risk_compare,
    "stream_event_lateness": stream.stream_event_lateness,
    "stream_unit_risk": stream.stream_unit_risk,
}
