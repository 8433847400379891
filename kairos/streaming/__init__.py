"""Streaming jobs that keep current-state tables up to date and survive restarts."""
