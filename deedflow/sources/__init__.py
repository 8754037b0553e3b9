"""Reading input tables with declared schemas and writing stage outputs."""
