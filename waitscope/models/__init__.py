"""Fitted models: forecasts, breach and wait predictions, hospital effects and peer groups."""
