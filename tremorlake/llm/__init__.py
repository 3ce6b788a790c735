"""Preparation of text and vector collections for training: near-duplicates, quality, mixing, packing."""
