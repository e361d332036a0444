SELECT * EXCLUDE (landed_at, flight_date)
FROM typed_flights
