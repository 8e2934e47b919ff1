"""Structured Streaming jobs that keep tables current as invoice lines arrive."""
