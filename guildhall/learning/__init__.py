"""Models and forecasts trained on warehouse data, and the model store used for scoring."""
