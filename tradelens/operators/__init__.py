"""Reusable DataFrame -> DataFrame operators shared by the domain plans."""
