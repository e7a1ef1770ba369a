"""Classification, forecasting and clustering models for the typed incident records."""
