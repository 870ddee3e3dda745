"""Log sources and sinks: topics, landing zones, folders and tables."""
