"""Consolidate CRM contacts and ERP customers into a single leads table with Spark."""

__version__ = "0.1.0"
