"""Batch jobs: each reads stored inputs, applies operators and writes stored outputs."""
