SELECT op_carrier, dest, origin, year, month,
       journey_friction_index, airport_bottleneck_score, airline_reliability_score,
       weather_disruption_index, operational_health_score
FROM route_scores
