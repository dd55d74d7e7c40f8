"""Structured Streaming jobs that keep monthly totals and funnels current."""
