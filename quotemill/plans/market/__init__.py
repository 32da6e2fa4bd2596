"""Market-wide analytics that compare monthly changes across all symbols."""
