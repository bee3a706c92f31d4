"""Structured Streaming jobs over delivery files arriving in a landing folder."""
