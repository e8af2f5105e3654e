"""Loads and analytical queries composed from the operators."""
