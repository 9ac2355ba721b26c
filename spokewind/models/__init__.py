"""Models trained on historical data: station types, availability forecasts and weather labels."""
