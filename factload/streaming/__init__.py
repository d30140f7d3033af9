"""Streaming loads with checkpoint recovery and exactly-once micro-batch processing."""
