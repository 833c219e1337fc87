"""Operators that prepare a large document corpus for language-model training."""
