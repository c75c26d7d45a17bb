"""Analytical queries on the star schema: dashboard views, box-office reports and approximate aggregates."""
