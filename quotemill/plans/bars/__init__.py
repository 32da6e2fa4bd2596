"""Per-symbol time series analysis of typed monthly bars: price changes, quality checks, trends and rollups."""
