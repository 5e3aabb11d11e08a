"""Readers for Parquet folders, saved CRM responses and relational databases."""
