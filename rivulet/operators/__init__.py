"""Reusable DataFrame operators: ordered scans, windows, sessions, joins."""
