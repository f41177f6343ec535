"""Shared views of the radar data, used by loads, reports, models and streams."""
