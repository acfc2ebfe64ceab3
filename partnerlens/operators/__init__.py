"""Report operators: KPI series, store sections, the scorecard, windows."""
