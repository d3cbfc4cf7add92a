"""Reusable DataFrame transformations: cleaning, the fact table and skew-safe algorithms."""
