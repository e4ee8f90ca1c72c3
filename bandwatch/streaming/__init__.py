"""Structured Streaming form of the daily load and alert queue."""
