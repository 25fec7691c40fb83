"""Relational operators over prepared events and orders."""
