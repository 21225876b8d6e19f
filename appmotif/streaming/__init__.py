"""Structured Streaming jobs over the usage telemetry and catalog streams."""
