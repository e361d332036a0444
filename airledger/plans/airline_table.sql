SELECT *,
       coalesce(avg_dep_delay, 0) + coalesce(avg_arr_delay, 0) + coalesce(avg_taxi_out, 0) + coalesce(avg_taxi_in, 0)
           AS journey_friction_index,
       (coalesce(avg_taxi_out, 0) + coalesce(avg_taxi_in, 0)) / nullif(coalesce(avg_air_time, 1), 0)
           AS airport_bottleneck_score,
       0.6e0 * on_time_arr_pct + 0.4e0 * on_time_dep_pct AS airline_reliability_score,
       coalesce(avg_o_prcp, 0) + coalesce(avg_o_wspd, 0) + coalesce(avg_d_prcp, 0) + coalesce(avg_d_wspd, 0)
           AS weather_disruption_index,
       100 - journey_friction_index - 10 * airport_bottleneck_score - 2 * weather_disruption_index
           + airline_reliability_score AS operational_health_score
FROM customers_table
