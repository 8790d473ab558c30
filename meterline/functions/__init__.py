"""Column expressions for loosely typed JSON, meter readings and timestamps."""
