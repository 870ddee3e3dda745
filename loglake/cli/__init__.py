"""Command-line interface. Each command is a single job that a scheduler can run and rerun."""
