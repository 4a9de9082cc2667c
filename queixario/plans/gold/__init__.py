"""Gold layer: rankings, annual summaries, risk classes and comparisons."""
