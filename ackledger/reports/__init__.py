"""Operational reports on requests, locks, devices, clocks and the topic."""
