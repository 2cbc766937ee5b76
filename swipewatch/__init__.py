"""Card-payment risk analytics on Spark: features, scoring, alerts, investigations and reports."""

__version__ = "0.1.0"
