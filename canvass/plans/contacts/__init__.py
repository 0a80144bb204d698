"""Supporter records: validation, deduplication, history and acquisition."""
