"""DataFrame transformations from raw readings to served KPIs, and shared utilities for handling data skew."""
