"""Models trained on play history: recommendations, segments, forecasts and anomaly scores."""
