"""Tests for the waitscope library."""
