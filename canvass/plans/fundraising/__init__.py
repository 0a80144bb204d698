"""Fundraising analytics: donor summary, payment ledger, trends, donors and monthly giving."""
