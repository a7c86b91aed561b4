"""Operators for preparing language-model training text: cleaning, classification, de-duplication and packing."""
