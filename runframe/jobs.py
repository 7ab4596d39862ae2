"""Registry of the batch jobs that run on a data directory and the streaming jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runframe.learning import patterns, predictions
from runframe.plans import (
    archive,
    audits,
    boiling,
    cases,
    comparison,
    control,
    diagnostics,
    exports,
    feeds,
    fits,
    heatup,
    literature,
    metrics,
    overview,
    properties,
    refresh,
    results,
    staging,
    study,
    summaries,
    trial_list,
    validation,
)
from runframe.streaming import alerts, averages, ingest, monitoring
from runframe.streaming.job import StreamJob

Job = Callable[[SparkSession, str], DataFrame]

_BATCH_JOBS = (
    staging.stage_runs,
    staging.refresh_staged_runs,
    staging.scan_run_files,
    staging.channel_summary,
    heatup.benchmark_rise_rows,
    heatup.run_rise_times,
    heatup.heatup_master_curve,
    heatup.heatup_time_constants,
    results.run_results,
    overview.trial_summary,
    metrics.fit_metrics,
    cases.free_parameter_metrics,
    metrics.approx_error_quantiles,
    feeds.error_scatter_feed,
    feeds.error_histograms,
    feeds.plot_extents,
    feeds.fit_curve_feed,
    feeds.fit_point_feed,
    literature.literature_table,
    literature.literature_audit,
    literature.literature_envelope,
    literature.boiling_power_laws,
    exports.labelled_export,
    exports.csv_round_trip,
    control.compare_row_fits,
    control.control_checkpoints,
    control.control_checkpoint_fits,
    control.level_segments,
    control.setpoint_tracking,
    study.reproduce_study,
    refresh.refresh_results,
    audits.run_file_audit,
    audits.header_unit_audit,
    audits.trial_coverage,
    trial_list.load_trials,
    trial_list.sensor_positions,
    trial_list.sensor_readings_long,
    trial_list.trial_entry_violations,
    archive.archive_records,
    archive.approx_activity_counts,
    validation.record_check_report,
    validation.repair_tails,
    validation.repair_within_runs,
    validation.rejected_runs,
    diagnostics.sensor_outages,
    diagnostics.logging_health,
    diagnostics.steady_state_check,
    diagnostics.despike_runs,
    summaries.run_tails,
    summaries.tail_confidence,
    summaries.catalogue_aggregate,
    summaries.channel_describe,
    summaries.plot_downsample,
    summaries.approx_channel_quantiles,
    fits.tail_length_sweep,
    fits.fin_fit,
    fits.fit_errors,
    fits.linear_fit,
    fits.trial_shared_loss_fit,
    fits.sensor_dropout_fits,
    fits.sensor_bias,
    fits.fit_any_parameters,
    properties.water_temperature,
    properties.water_sensor_offsets,
    properties.rod_conductivity,
    comparison.literature_overlay,
    comparison.runs_against_literature,
    comparison.nearest_literature_point,
    boiling.boiling_curves,
    boiling.boiling_hysteresis,
    boiling.surface_constants,
    boiling.surface_comparison,
    boiling.setup_repeatability,
    boiling.energy_balance,
    ingest.stream_ingest_records,
    averages.stream_tail_means,
    averages.stream_file_changes,
    monitoring.stream_window_health,
    monitoring.stream_logging_sessions,
    monitoring.stream_surface_estimates,
    alerts.stream_overheat_alerts,
    predictions.superheat_model,
    predictions.trial_quality_model,
    predictions.virtual_sensor,
    patterns.operating_regimes,
    patterns.run_anomaly_scores,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _BATCH_JOBS}

# The job `stream_<name>` backfills the stream `<name>` from stored history.
STREAMS: dict[str, type[StreamJob]] = {
    "ingest_records": ingest.Ingest,
    "tail_means": averages.TailMeans,
    "file_changes": averages.FileAverages,
    "window_health": monitoring.BathHealth,
    "logging_sessions": monitoring.LoggingPeriods,
    "surface_estimates": monitoring.SurfaceEstimates,
    "overheat_alerts": alerts.OverheatAlerts,
}
