"""DataFrame building blocks: cleaning, row selection, and skew-safe joins, ranks and quantiles."""
