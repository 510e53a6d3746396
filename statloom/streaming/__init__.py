"""Structured Streaming utilities for file sources and restartable sinks."""
