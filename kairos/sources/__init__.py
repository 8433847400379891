"""Readers of the marketing tables with declared schemas."""
