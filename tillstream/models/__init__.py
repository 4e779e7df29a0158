"""Models trained on event data for prediction, forecasting, segmentation and anomaly detection."""
