"""Column expressions: text, dates, areas and nested literal text; no DataFrame logic."""
