"""Structured Streaming sources, sinks and jobs over message topics and folders."""
