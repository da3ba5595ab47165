"""Stored tables that are kept current instead of being loaded anew."""
