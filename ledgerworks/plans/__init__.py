"""The jobs, grouped by business area."""
