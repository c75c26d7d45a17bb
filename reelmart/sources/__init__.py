"""Data sources and sinks: deliveries, raw text feeds, table directories and databases."""
