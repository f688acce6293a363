"""Machine learning models for fraud and failure scoring, customer segmentation, forecasting and anomaly detection."""
