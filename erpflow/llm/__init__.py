"""Operators for building language-model training corpora from text tables."""
