"""DataFrame building blocks: incremental loads, quality checks, ranks and windows."""
