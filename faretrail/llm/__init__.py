"""Operators for preparing language-model training text: documents, pages and conversations."""
