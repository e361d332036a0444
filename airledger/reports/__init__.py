"""Carrier, airport, route and weather reports built from typed flight records.

Every report aggregates flights before applying window functions or ranking, so window partition
sizes are bounded by the number of dates or the size of the route network, not by flight volume.
"""
