"""Time series, revision and spatial analytics for the forecasts."""
