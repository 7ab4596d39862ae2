"""Spark ML models for the study: prediction, quality scoring, clustering and anomaly detection."""
