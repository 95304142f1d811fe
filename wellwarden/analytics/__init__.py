"""Analyses beyond the daily KPIs: trends, outages, failures, sensors and feeds."""
