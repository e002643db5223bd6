"""Operators that turn a raw web and document corpus into language-model training data."""
