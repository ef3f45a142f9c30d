"""Preparation of training text: scoring, filtering, deduplication, scanning and packing."""
