"""Multi-hop graph analytics over devices, pages and products."""
