"""Read-only reports on connections, IP addresses, user agents and data lake health."""
