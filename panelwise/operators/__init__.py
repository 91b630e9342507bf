"""Reusable DataFrame operators for snapshot panels."""
