"""Operators that turn a large collection of raw texts into training data for language models."""
