"""Output sinks: committed tables, named files and shared scratch space."""
