"""Reusable DataFrame -> DataFrame transforms of the warehouse."""
