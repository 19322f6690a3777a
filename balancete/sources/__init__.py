"""Readers for the three ledger sources: sheet tables, Excel files and sheets exported as text."""
