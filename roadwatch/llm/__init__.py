"""Preparation of language-model training data: cleaning, de-duplication, scoring, mixing and packing."""
