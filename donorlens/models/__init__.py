"""Statistical models for prediction, segmentation, forecasting and seasonality."""
