SELECT now.year, now.month, now.op_carrier,
       -(now.journey_friction_index - earlier.journey_friction_index) AS friction_effect,
       -10 * (now.airport_bottleneck_score - earlier.airport_bottleneck_score) AS bottleneck_effect,
       -2 * (now.weather_disruption_index - earlier.weather_disruption_index) AS weather_effect,
       now.airline_reliability_score - earlier.airline_reliability_score AS reliability_effect,
       now.operational_health_score - earlier.operational_health_score AS health_change
FROM carrier_month_scores AS now
JOIN carrier_month_scores AS earlier
  ON earlier.op_carrier = now.op_carrier AND earlier.year * 12 + earlier.month + 1 = now.year * 12 + now.month
