"""Models trained on the forecasts: bias corrections, probabilities, fallback values and fault scores."""
