"""Scans and sinks: raw archives, JSON lines, CSV, landed API pages and topic streams."""
