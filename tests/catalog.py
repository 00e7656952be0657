"""Query names and the library functions that answer them, for the tests."""

from crashscope.plans import (
    chicago, crash_register, deliveries, nyc, nyc_places, reports, storage, tables, us, us_days, us_hotspots, us_live, us_secondary, us_severity, us_streets, us_tiles,
    us_trends, us_weather, us_yearly,
)

QUERIES = {
    "report_us": reports.report_us,
    "report_us_full": reports.report_us_full,
    "report_us_yearly": reports.report_us_yearly,
    "report_chicago": reports.report_chicago,
    "report_nyc": reports.report_nyc,
    "load_us_crashes": tables.load_us_crashes,
    "load_chicago_crashes": tables.load_chicago_crashes,
    "load_nyc_crashes": tables.load_nyc_crashes,
    "store_us_by_year": storage.store_us_by_year,
    "append_missing_years": storage.append_missing_years,
    "read_stored_years": storage.read_stored_years,
    "refresh_stored_years": storage.refresh_stored_years,
    "us_top_states_per_severity": us.top_states_per_severity,
    "us_by_hour": us.by_hour,
    "us_by_weekday": us.by_weekday,
    "us_city_ranking": us.city_ranking,
    "us_state_ranking": us.state_ranking,
    "us_year_ranking": us.year_ranking,
    "us_top_temp_ranges": us.top_temp_ranges,
    "us_top_weather": us.top_weather,
    "us_top_states": us.top_states,
    "us_by_severity": us.by_severity,
    "us_top_states_by_weather": us.top_states_by_weather,
    "us_co_weather": us.co_weather,
    "us_co_wind": us.co_wind,
    "us_co_i70_weather": us.co_i70_weather,
    "us_top_interstates": us.top_interstates,
    "us_top_interstates_snow": us.top_interstates_snow,
    "us_top_states_on_route": us.top_states_on_route,
    "us_top_states_on_route_snow": us.top_states_on_route_snow,
    "us_top_interstates_normalized": us.top_interstates_normalized,
    "us_top_states_on_route_exact": us.top_states_on_route_exact,
    "yearly_weather_with_nulls": us_yearly.weather_with_nulls,
    "yearly_state_ranking": us_yearly.state_ranking,
    "yearly_temp_ranges": us_yearly.temp_ranges,
    "yearly_weather": us_yearly.weather,
    "yearly_states_by_weather": us_yearly.states_by_weather,
    "yearly_co_weather": us_yearly.co_weather,
    "yearly_co_i70_weather": us_yearly.co_i70_weather,
    "yearly_interstates": us_yearly.interstates,
    "yearly_interstates_snow": us_yearly.interstates_snow,
    "yearly_states_on_route": us_yearly.states_on_route,
    "yearly_counts": us_yearly.counts,
    "yearly_top_interstates": us_yearly.top_interstates,
    "yearly_top_temp_ranges": us_yearly.top_temp_ranges,
    "us_valid_year_ranking": us_trends.valid_year_ranking,
    "us_top10_temp_bins_per_year": us_trends.top10_temp_bins_per_year,
    "us_temp_bin_trend": us_trends.temp_bin_trend,
    "us_top_temp_bins": us_trends.top_temp_bins,
    "us_top10_weather_per_year": us_trends.top10_weather_per_year,
    "us_weather_trend": us_trends.weather_trend,
    "us_top5_weather_per_year": us_trends.top5_weather_per_year,
    "us_top_temp_bands_per_year": us_trends.top_temp_bands_per_year,
    "us_state_trend": us_trends.state_trend,
    "us_state_trend_by_weather": us_trends.state_trend_by_weather,
    "us_weekdays_per_year": us_trends.weekdays_per_year,
    "us_top_hours_per_year": us_trends.top_hours_per_year,
    "us_top_months_per_year": us_trends.top_months_per_year,
    "us_top_month_names_per_year": us_trends.top_month_names_per_year,
    "us_coordinate_hotspots": us_trends.coordinate_hotspots,
    "us_ca_top_descriptions": us_trends.ca_top_descriptions,
    "us_city_hotspots": us_trends.city_hotspots,
    "us_wind_bins": us_trends.wind_bins,
    "us_street_hotspots": us.street_hotspots,
    "us_states_by_wind_side": us.states_by_wind_side,
    "us_peak_day_profile": us.peak_day_profile,
    "yearly_peak_day_profile": us.yearly_peak_day_profile,
    "us_states_by_hazard_mention": us.states_by_hazard_mention,
    "us_road_feature_counts": us.road_feature_counts,
    "chicago_by_year": chicago.by_year,
    "chicago_by_weekday_number": chicago.by_weekday_number,
    "chicago_by_hour": chicago.by_hour,
    "chicago_breakdowns": chicago.breakdowns,
    "chicago_top10_by_attribute": chicago.top10_by_attribute,
    "chicago_year_span": chicago.year_span,
    "chicago_by_weekday": chicago.by_weekday,
    "chicago_year_ranking": chicago.year_ranking,
    "chicago_year_ranking_all": chicago.year_ranking_all,
    "chicago_by_hour_in_range": chicago.by_hour_in_range,
    "chicago_by_month": chicago.by_month,
    "nyc_by_year": nyc.by_year,
    "nyc_by_weekday": nyc.by_weekday,
    "nyc_by_hour": nyc.by_hour,
    "nyc_by_borough": nyc.by_borough,
    "nyc_pedestrian_casualties": nyc.pedestrian_casualties,
    "nyc_by_vehicle_type": nyc.by_vehicle_type,
    "nyc_top10_by_attribute": nyc.top10_by_attribute,
    "nyc_year_span": nyc.year_span,
    "nyc_year_ranking": nyc.year_ranking,
    "nyc_year_ranking_all": nyc.year_ranking_all,
    "nyc_by_weekday_parsed": nyc.by_weekday_parsed,
    "nyc_by_hour_parsed": nyc.by_hour_parsed,
    "nyc_by_month": nyc.by_month,
    "nyc_boroughs_completed": nyc_places.boroughs_completed,
    "nyc_intersection_ranking": nyc_places.intersection_ranking,
    "us_states_heavy_rain": us.states_heavy_rain,
    "us_states_snow": us.states_snow,
    "us_states_mostly_cloudy": us.states_mostly_cloudy,
    "us_states_fair": us.states_fair,
    "us_states_i95": us.states_i95,
    "us_states_i10": us.states_i10,
    "us_states_i5": us.states_i5,
    "us_states_i75": us.states_i75,
    "us_states_i80": us.states_i80,
    "us_states_i90_snow": us.states_i90_snow,
    "us_states_i94_snow": us.states_i94_snow,
    "us_states_i80_snow": us.states_i80_snow,
    "us_states_i35_snow": us.states_i35_snow,
    "us_states_i70_snow": us.states_i70_snow,
    "yearly_top_states_per_severity": us.top_states_per_severity,
    "yearly_states_heavy_rain": us_yearly.states_heavy_rain,
    "yearly_states_snow": us_yearly.states_snow,
    "yearly_states_mostly_cloudy": us_yearly.states_mostly_cloudy,
    "yearly_states_fair": us.states_fair,
    "yearly_co_wind": us.co_wind,
    "us_state_trend_heavy_rain": us_trends.state_trend_heavy_rain,
    "us_state_trend_light_snow": us_trends.state_trend_light_snow,
    "us_state_trend_snow": us_trends.state_trend_snow,
    "us_state_trend_mostly_cloudy": us_trends.state_trend_mostly_cloudy,
    "us_co_hotspots": us_trends.co_hotspots,
    "us_ca_hotspots": us_trends.ca_hotspots,
    "chicago_by_weather": chicago.by_weather,
    "chicago_by_crash_type": chicago.by_crash_type,
    "chicago_by_road_defect": chicago.by_road_defect,
    "chicago_by_injury": chicago.by_injury,
    "chicago_by_cause": chicago.by_cause,
    "chicago_top_surfaces": chicago.top_surfaces,
    "chicago_top_causes": chicago.top_causes,
    "nyc_top_factors": nyc.top_factors,
    "nyc_top_vehicle_types": nyc.top_vehicle_types,
    "column_profile": tables.column_profile,
    "us_combined_batches": tables.combined_batches,
    "sample_per_year": tables.sample_per_year,
    "us_working_subset": tables.working_subset,
    "us_sample_estimates": tables.sample_estimates,
    "crash_master": deliveries.crash_master,
    "report_source_comparison": deliveries.source_comparison,
    "us_delivery_changes": deliveries.delivery_changes,
    "quarantine_unreadable_times": deliveries.unreadable_times,
    "us_hotspot_areas": us_hotspots.hotspot_areas,
    "us_secondary_crashes": us_secondary.secondary_crashes,
    "us_live_rankings": us_live.live_rankings,
    "us_weather_filled": us_weather.weather_filled,
    "us_unusual_days": us_days.unusual_days,
    "us_clearance_times": us_days.clearance_times,
    "us_map_tiles": us_tiles.map_tiles,
    "us_crash_bursts": us_streets.crash_bursts,
    "us_distinct_streets": us_streets.distinct_streets,
    "us_severity_factors": us_severity.severity_factors,
    "crash_register": crash_register.crash_register,
}
