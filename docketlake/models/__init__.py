"""Models trained on the lake's historical data for forecasting, repair, scoring and clustering."""
