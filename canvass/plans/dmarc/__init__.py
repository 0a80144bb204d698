"""DMARC aggregate reports (RFC 7489): mail providers' authentication results for our domains."""
