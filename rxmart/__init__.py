"""Prescription-sales analytics on Apache Spark: from landed feeds to business tables."""

__version__ = "0.1.0"
