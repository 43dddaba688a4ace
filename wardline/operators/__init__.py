"""Reusable operators over any DataFrame."""
