"""Mailing analytics: sends, opens, reach, revenue attribution and automated open detection."""
