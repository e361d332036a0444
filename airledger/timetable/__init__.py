"""Analyses of scheduled flight legs, which include aircraft IDs and scheduled times."""
