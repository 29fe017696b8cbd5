"""Change tracking for published data, across releases and through the corrections feed."""
