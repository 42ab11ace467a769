"""Data quality checks that report rows dropped by cleaning and anomalies in the cleaned data."""
