"""Surgical wait-list analytics on Spark: clean, publish and analyse data releases."""

from waitscope.operators.cleaning import clean
from waitscope.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings", "clean"]
