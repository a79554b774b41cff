"""Readers for the event logs and the rater export."""
