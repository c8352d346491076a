"""Structured Streaming queries of the speed layer and the collector."""
