"""Pairs of (job, equivalent DuckDB SQL) compared by the tests, all taken from the library."""

from __future__ import annotations

from puntuale import jobs
from puntuale.operators import (analytics, connections, feed_health, punctuality, quality, reports, service_day, staging,
                                timetable, timetable_checks)

CASES = {
    "stage_trip_updates": (jobs.stage_trip_updates, staging.STAGE_TRIP_UPDATES_SQL),
    "stage_vehicle_positions": (jobs.stage_vehicle_positions, staging.STAGE_VEHICLE_POSITIONS_SQL),
    "stage_routes": (jobs.stage_routes, staging.STAGE_ROUTES_SQL),
    "stage_stops": (jobs.stage_stops, staging.STAGE_STOPS_SQL),
    "stage_stop_times": (jobs.stage_stop_times, staging.STAGE_STOP_TIMES_SQL),
    "normalize_route_ids": (jobs.normalize_route_ids, staging.NORMALIZE_ROUTE_IDS_SQL),
    "latest_stop_reports": (jobs.latest_stop_reports, punctuality.LATEST_STOP_REPORTS_SQL),
    "stop_observations": (jobs.stop_observations, punctuality.STOP_OBSERVATIONS_SQL),
    "flag_on_time": (jobs.flag_on_time, punctuality.FLAG_ON_TIME_SQL),
    "match_schedule": (jobs.match_schedule, punctuality.MATCH_SCHEDULE_SQL),
    "daily_route_otp": (jobs.daily_route_otp, punctuality.DAILY_ROUTE_OTP_SQL),
    "route_labels": (jobs.route_labels, reports.ROUTE_LABELS_SQL),
    "route_report": (jobs.route_report, reports.ROUTE_REPORT_SQL),
    "filter_report_dates": (jobs.filter_report_dates, reports.FILTER_REPORT_DATES_SQL),
    "otp_kpis": (jobs.otp_kpis, reports.OTP_KPIS_SQL),
    "network_trend": (jobs.network_trend, reports.NETWORK_TREND_SQL),
    "route_trend": (jobs.route_trend, reports.ROUTE_TREND_SQL),
    "route_totals": (jobs.route_totals, reports.ROUTE_TOTALS_SQL),
    "routes_with_min_observations": (jobs.routes_with_min_observations, reports.ROUTES_WITH_MIN_OBSERVATIONS_SQL),
    "worst_routes": (jobs.worst_routes, reports.WORST_ROUTES_SQL),
    "otp_captions": (jobs.otp_captions, reports.OTP_CAPTIONS_SQL),
    "date_bounds": (jobs.date_bounds, reports.DATE_BOUNDS_SQL),
    "route_options": (jobs.route_options, reports.ROUTE_OPTIONS_SQL),
    "report_by_day": (jobs.report_by_day, reports.REPORT_BY_DAY_SQL),
    "dashboard_for_range": (jobs.dashboard_for_range, reports.DASHBOARD_FOR_RANGE_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_unique_combination": (jobs.check_unique_combination, quality.CHECK_UNIQUE_COMBINATION_SQL),
    "check_range": (jobs.check_range, quality.CHECK_RANGE_SQL),
    "run_quality_checks": (jobs.run_quality_checks, quality.RUN_QUALITY_CHECKS_SQL),
    "stop_daily_otp": (jobs.stop_daily_otp, analytics.STOP_DAILY_OTP_SQL),
    "route_hourly_otp": (jobs.route_hourly_otp, analytics.ROUTE_HOURLY_OTP_SQL),
    "worst_trips": (jobs.worst_trips, analytics.WORST_TRIPS_SQL),
    "monthly_route_otp": (jobs.monthly_route_otp, analytics.MONTHLY_ROUTE_OTP_SQL),
    "route_otp_day_change": (jobs.route_otp_day_change, analytics.ROUTE_OTP_DAY_CHANGE_SQL),
    "rolling_7day_route_otp": (jobs.rolling_7day_route_otp, analytics.ROLLING_7DAY_ROUTE_OTP_SQL),
    "delay_distribution_by_route": (jobs.delay_distribution_by_route, analytics.DELAY_DISTRIBUTION_BY_ROUTE_SQL),
    "headway_regularity": (jobs.headway_regularity, analytics.HEADWAY_REGULARITY_SQL),
    "route_delay_growth": (jobs.route_delay_growth, analytics.ROUTE_DELAY_GROWTH_SQL),
    "stop_dwell_times": (jobs.stop_dwell_times, service_day.STOP_DWELL_TIMES_SQL),
    "route_delay_growth_by_hour": (jobs.route_delay_growth_by_hour, analytics.ROUTE_DELAY_GROWTH_BY_HOUR_SQL),
    "route_otp_by_service_pattern": (jobs.route_otp_by_service_pattern, timetable.ROUTE_OTP_BY_SERVICE_PATTERN_SQL),
    "trip_retiming_advice": (jobs.trip_retiming_advice, analytics.TRIP_RETIMING_ADVICE_SQL),
    "arrival_prediction_accuracy": (jobs.arrival_prediction_accuracy, analytics.ARRIVAL_PREDICTION_ACCURACY_SQL),
    "first_last_trip_punctuality": (jobs.first_last_trip_punctuality, service_day.FIRST_LAST_TRIP_PUNCTUALITY_SQL),
    "null_delay_losses": (jobs.null_delay_losses, analytics.NULL_DELAY_LOSSES_SQL),
    "unmatched_observations": (jobs.unmatched_observations, analytics.UNMATCHED_OBSERVATIONS_SQL),
    "feed_coverage_by_hour": (jobs.feed_coverage_by_hour, feed_health.FEED_COVERAGE_BY_HOUR_SQL),
    "late_arriving_rows": (jobs.late_arriving_rows, feed_health.LATE_ARRIVING_ROWS_SQL),
    "repeated_polls": (jobs.repeated_polls, feed_health.REPEATED_POLLS_SQL),
    "vehicle_position_quality_daily": (jobs.vehicle_position_quality_daily,
                                       feed_health.VEHICLE_POSITION_QUALITY_DAILY_SQL),
    "vehicle_speed_by_route": (jobs.vehicle_speed_by_route, feed_health.VEHICLE_SPEED_BY_ROUTE_SQL),
    "vehicle_trip_conflicts": (jobs.vehicle_trip_conflicts, feed_health.VEHICLE_TRIP_CONFLICTS_SQL),
    "latest_vehicle_positions": (jobs.latest_vehicle_positions, feed_health.LATEST_VEHICLE_POSITIONS_SQL),
    "duplicate_timetable_keys": (jobs.duplicate_timetable_keys, timetable.DUPLICATE_TIMETABLE_KEYS_SQL),
    "scheduled_trips_per_day": (jobs.scheduled_trips_per_day, timetable.SCHEDULED_TRIPS_PER_DAY_SQL),
    "observed_vs_scheduled_trips": (jobs.observed_vs_scheduled_trips, timetable.OBSERVED_VS_SCHEDULED_TRIPS_SQL),
    "route_stop_overlap": (jobs.route_stop_overlap, timetable.ROUTE_STOP_OVERLAP_SQL),
    "timetable_validation": (jobs.timetable_validation, timetable_checks.TIMETABLE_VALIDATION_SQL),
    "missed_connections": (jobs.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    "build_otp_mart": (jobs.build_otp_mart, punctuality.DAILY_ROUTE_OTP_SQL),
    "write_otp_mart": (jobs.write_otp_mart, punctuality.DAILY_ROUTE_OTP_SQL),
    "full_refresh_otp_mart": (jobs.full_refresh_otp_mart, punctuality.DAILY_ROUTE_OTP_SQL),
    "merge_stop_reports_increment": (jobs.merge_stop_reports_increment, punctuality.LATEST_STOP_REPORTS_SQL),
}
