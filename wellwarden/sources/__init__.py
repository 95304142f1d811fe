"""Readers and writers for raw files, medallion layers, the serving table and scratch space."""
