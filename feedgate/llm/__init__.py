"""Preparing training text at scale: scoring, filtering, deduplication, mixing and packing."""
