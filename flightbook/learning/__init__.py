"""Models trained on delivery history: forecasts, risk scores, click rates and delivery patterns."""
