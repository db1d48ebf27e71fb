"""Data preparation, training, calibration and scoring for the risk models."""
