"""Analyses of the fact table: the five published views and related reports."""
