"""Estimation, forecasting and clustering models trained on meter readings."""
