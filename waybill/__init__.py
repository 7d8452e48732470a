"""Waybill migrates ERP tables between systems on Spark and reconciles the results."""

__version__ = "0.2.0"
