"""Readers for stored tables and landed feeds, and table writers."""
