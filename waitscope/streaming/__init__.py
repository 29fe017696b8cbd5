"""Structured Streaming jobs for rows, workbooks and corrections that arrive between releases.

Each job stores its checkpoints under its target folder and resumes from them. No job uses a
watermark, because corrections to old quarters must be accepted however late they arrive.
"""
