"""Readers for the input tables and the ack topic."""
