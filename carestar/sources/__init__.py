"""Readers for the landed feeds: raw tables, JSON bundles, delimited lines, file listings."""
