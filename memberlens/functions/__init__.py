"""Column-level building blocks: filter sets, text cleaning and CSV field parsing."""
