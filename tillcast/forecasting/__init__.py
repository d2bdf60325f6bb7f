"""Forecasting methods beyond the main revenue timeline, and backtests to evaluate accuracy."""
