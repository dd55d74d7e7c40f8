"""Reusable DataFrame operators: latest-per-key, panels, aggregates, fixed effects, matching."""
