"""Exceptions raised when a job cannot continue."""


class WaitscopeError(Exception):
    """Base class for all waitscope errors."""


class MissingColumnsError(WaitscopeError):
    """A raw release is missing one of its nine required columns."""


class MissingFilesError(WaitscopeError):
    """Required input files are missing."""


class BadFilesError(WaitscopeError):
    """Some of a release's files can't be loaded, so the release would be incomplete."""


class InvalidRowsError(WaitscopeError):
    """A row failed type conversion during a strict load."""


class IncompleteLoadError(WaitscopeError):
    """An export or a stored table is missing expected rows."""


class UnsafeFolderError(WaitscopeError):
    """The output folder is not safe to write to."""
