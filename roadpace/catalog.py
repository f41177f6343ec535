"""Registry of the queries available from the CLI. Each takes `(spark, data_dir)` and optional parameters."""

from roadpace.loading import archive, incremental, late_arrivals, maintenance, retention
from roadpace.models import (
    incidents,
    missed_sites,
    next_site,
    travel_time,
    usage,
    vehicle_class,
    volume,
)
from roadpace.plans import batches, extract, speeds
from roadpace.quality import (
    devices,
    losses,
    matrix,
    method,
    misreads,
    plausibility,
    target,
)
from roadpace.streaming import sites as live_sites
from roadpace.streaming import snapshots as live_snapshots
from roadpace.streaming import speeds as live_speeds
from roadpace.streaming import vehicles as live_vehicles
from roadpace.traffic import (
    estimates,
    incident_costs,
    network,
    regions,
    segments,
    sites,
)
from roadpace.vehicles import convoys, enforcement, movements

QUERIES = {
    query.__name__: query
    for query in (
        extract.extract_passages,
        extract.clean_passages,
        speeds.average_speed_daily,
        speeds.average_speed_aligned,
        speeds.average_speed_by_window,
        speeds.speed_derivation_trace,
        batches.missing_days,
        batches.missing_half_days,
        incremental.daily_incremental_load,
        incremental.half_day_backfill,
        incremental.csv_snapshot_export,
        late_arrivals.late_passage_merge,
        late_arrivals.late_target_merge,
        maintenance.reload_loaded_days,
        maintenance.target_deduplication,
        maintenance.target_id_repair,
        maintenance.history_sync,
        retention.plate_retention,
        archive.snapshot_import,
        archive.snapshot_recovery,
        archive.snapshot_reconciliation,
        losses.cleaning_funnel,
        losses.null_profile,
        losses.orphan_references,
        losses.repeat_plate_counts,
        losses.rejected_passages,
        matrix.distance_matrix_audit,
        matrix.coordinate_validation,
        matrix.missing_distance_pairs,
        matrix.distance_gap_fill,
        target.target_id_audit,
        target.loaded_day_summary,
        target.target_preview,
        target.derived_speed_outliers,
        method.batch_boundary_loss,
        method.speed_method_comparison,
        devices.plate_read_quality,
        devices.approx_heavy_plates,
        devices.device_outages,
        devices.device_delivery_lag,
        devices.device_speed_drift,
        misreads.double_trigger_collapse,
        misreads.plate_misread_candidates,
        plausibility.implausible_sighting_filter,
        movements.vehicle_legs,
        movements.vehicle_trips,
        movements.origin_destination_matrix,
        movements.frequent_routes,
        movements.fleet_visit_frequency,
        enforcement.section_speeding,
        enforcement.repeat_speeders,
        enforcement.cloned_plate_suspects,
        convoys.convoy_pairs,
        convoys.convoy_groups,
        sites.site_hourly_traffic,
        sites.congestion_episodes,
        sites.site_peak_hour,
        sites.site_volume_anomalies,
        sites.lane_headways,
        segments.segment_travel_times,
        segments.segment_delay_ranking,
        incident_costs.incident_impact,
        regions.speed_rollup,
        regions.speed_profile_by_minute,
        network.site_flow_rank,
        network.flow_matrix_balancing,
        network.traffic_zones,
        estimates.approx_distinct_vehicles,
        estimates.approx_speed_percentiles,
        estimates.approx_site_overlap,
        travel_time.travel_time_model,
        next_site.next_site_prediction,
        vehicle_class.vehicle_class_imputation,
        volume.site_volume_forecast,
        volume.speed_flow_fit,
        usage.vehicle_usage_clusters,
        incidents.incident_detection,
        missed_sites.missed_site_inference,
        live_speeds.stream_clean_passages,
        live_speeds.stream_average_speed,
        live_sites.stream_site_traffic,
        live_vehicles.stream_section_speeding,
        live_vehicles.stream_vehicle_trips,
        live_vehicles.stream_last_seen_upsert,
        live_snapshots.stream_snapshot_ingest,
    )
}

STREAM_JOBS = {
    "clean_passages": live_speeds.CleanPassagesJob,
    "average_speed": live_speeds.AverageSpeedJob,
    "site_traffic": live_sites.SiteTrafficJob,
    "section_speeding": live_vehicles.SectionSpeedingJob,
    "vehicle_trips": live_vehicles.VehicleTripsJob,
    "last_seen_upsert": live_vehicles.LastSeenJob,
    "snapshot_ingest": live_snapshots.SnapshotIngestJob,
}
