"""Structured Streaming versions of the headline counts and the RFM table."""
