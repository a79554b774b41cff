"""Reusable DataFrame operators; each composes with ``DataFrame.transform``."""
