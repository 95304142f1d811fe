"""Structured Streaming jobs that consume the telemetry topic."""
