"""Metrics and reports for the dashboard pages.

Reports that take ``sales`` accept either the enriched sales or the materialized trajectory mart.
"""
