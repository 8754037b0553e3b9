"""Corpus operators for language-model training data; nothing else in the package imports them."""
