"""Shipment telemetry analytics on Spark: ingest, delay alerts, time-series tables and reports."""

__version__ = "0.1.0"
