"""Evaluate any scored table and generate alerts within the review team's capacity."""
