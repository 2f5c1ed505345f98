"""Encoding, splitting, weighting, training, tuning and calibrating the fraud model."""
