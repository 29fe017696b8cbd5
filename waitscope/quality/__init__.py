"""Data quality: profiling of raw releases and validation of the resulting fact table."""
