"""Multi-step jobs that build, refresh, repair and correct a warehouse."""
