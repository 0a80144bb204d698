"""Generic, skew-resistant DataFrame operators with no dependency on the CRM."""
