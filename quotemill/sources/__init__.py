"""Data sources and sinks: input tables, landing zones, stored tables and SQL warehouses."""
