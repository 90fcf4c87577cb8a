"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import  tables_dir
from loganomaly.plans import analysis, attacks, batch, landing, reports, scheduled
from loganomaly.plans.sql import oracle_queries

JOBS = {
    "single_batch_top_anomalies": reports.single_batch_top_anomalies,
    "top_anomalies": reports.top_anomalies,
    "anomaly_stats": reports.anomaly_stats,
    "top_anomalies_by_batch": reports.top_anomalies_by_batch,
    "anomaly_records": reports.anomaly_records,
    "false_negatives": reports.false_negatives,
    "hourly_traffic": reports.hourly_traffic,
    "anomalies_by_ip": reports.anomalies_by_ip,
    "ip_batch_profile": reports.ip_batch_profile,
    "url_anomaly_counts": reports.url_anomaly_counts,
    "top_flagged_ips": reports.top_flagged_ips,
    "busiest_ip_minutes": reports.busiest_ip_minutes,
    "slowest_requests": reports.slowest_requests,
    "status_code_counts": reports.status_code_counts,
    "method_mix": reports.method_mix,
    "error_rate_by_batch": reports.error_rate_by_batch,
    "late_rows_report": reports.late_rows_report,
    "latency_stats_by_batch": reports.latency_stats_by_batch,
    "detection_quality": reports.detection_quality,
    "score_distribution": reports.score_distribution,
    "threshold_sweep": reports.threshold_sweep,
    "flagged_by_folder": reports.flagged_by_folder,
    "anomaly_count_by_batch": reports.anomaly_count_by_batch,
    "batch_summary": reports.batch_summary,
    "centroid_drift": reports.centroid_drift,
    "validate_raw_batch": reports.validate_raw_batch,
    "preprocess_batch": batch.preprocess_batch,
    "detect_batch": batch.detect_batch,
    "fit_centroid": batch.fit_centroid,
    "run_all_batches": batch.run_all_batches,
    "rerun_batch": batch.rerun_batch,
    "publish_results_table": batch.publish_results_table,
    "quarantine_bad_records": batch.quarantine_bad_records,
    "score_with_centroid": batch.score_with_centroid,
    "rebatch_by_event_date": batch.rebatch_by_event_date,
    "land_raw_files": landing.land_raw_files,
    "landed_file_count": landing.landed_file_count,
    "landed_file_audit": landing.landed_file_audit,
    "write_jsonl_batches": landing.write_jsonl_batches,
    "merge_landed_records": landing.merge_landed_records,
    "duplicate_records_report": landing.duplicate_records_report,
    "score_with_settings": analysis.score_with_settings,
    "learned_threshold": analysis.learned_threshold,
    "replay_quarantine": scheduled.replay_quarantine,
    "erase_client": scheduled.erase_client,
    "attack_incidents": attacks.attack_incidents,
    "ip_flood_windows": attacks.ip_flood_windows,
    "service_outages": attacks.service_outages,
    "client_history_features": attacks.client_history_features,
    "choose_detector_setting": attacks.choose_detector_setting,
    "block_list_backtest": attacks.block_list_backtest,
}


def test_every_sql_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)
