"""Models trained on the clean log: churn, segmentation, forecasting and bot detection."""
