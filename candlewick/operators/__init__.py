"""DataFrame-to-DataFrame operators: candles, rolling windows, grading, dashboards, ML."""
