"""Structured Streaming sources and exactly-once jobs for landing files and pushed events."""
