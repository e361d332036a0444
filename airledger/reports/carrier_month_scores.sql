-- The five scores of each carrier's pooled flights per month.
SELECT year, month, op_carrier,
       count(*) AS total_flights,
       coalesce(avg(dep_delay), 0) + coalesce(avg(arr_delay), 0)
           + coalesce(avg(taxi_out), 0) + coalesce(avg(taxi_in), 0) AS journey_friction_index,
       (coalesce(avg(taxi_out), 0) + coalesce(avg(taxi_in), 0)) / nullif(coalesce(avg(air_time), 1), 0)
           AS airport_bottleneck_score,
       60 * avg(on_time_arr) + 40 * avg(on_time_dep) AS airline_reliability_score,
       coalesce(avg(o_prcp), 0) + coalesce(avg(o_wspd), 0) + coalesce(avg(d_prcp), 0) + coalesce(avg(d_wspd), 0)
           AS weather_disruption_index,
       100 - journey_friction_index - 10 * airport_bottleneck_score - 2 * weather_disruption_index
           + airline_reliability_score AS operational_health_score
FROM typed_flights
GROUP BY year, month, op_carrier
