"""Structured Streaming jobs over the admission and prescription feeds."""
