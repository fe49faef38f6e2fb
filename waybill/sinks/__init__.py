"""Sinks: tables that commit each load atomically and exactly once."""
