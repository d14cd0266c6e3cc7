"""Readers for raw tracker responses in the landing zone. All schemas are explicit, never inferred."""
