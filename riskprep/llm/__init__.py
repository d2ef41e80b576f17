"""Operators that clean and tokenize a text corpus for language-model training."""
