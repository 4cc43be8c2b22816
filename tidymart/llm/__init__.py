"""Preparing text for training language models: cleaning, deduplicating, screening and packing."""
