"""Analyses that require case-level registry data rather than quarterly aggregates."""
