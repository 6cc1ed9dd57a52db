"""Operators that prepare training text: language, duplicates, tokens, pages, archives and search."""
