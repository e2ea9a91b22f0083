"""Reusable column expressions, all made of built-in functions."""
