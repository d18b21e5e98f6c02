"""Forecasts of daily sessions per city, and the backtest that evaluates them."""
