"""Models for fraud classification, anomaly detection, segmentation and score calibration."""
