"""Audience segmentation: active, inactive and mailable subscribers."""
