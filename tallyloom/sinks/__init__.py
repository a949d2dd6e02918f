"""Idempotent writers for exports, keyed tables and SQL databases."""
