"""Fitted models: trends, seasonal curves, station offsets, forecasts, fault scores and clusters."""
