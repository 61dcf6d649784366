"""Models trained on rebate history: risk scoring, forecasting, segmentation, imputation and anomaly detection."""
