"""Prepare crawled pages and documents as training data for language models.

Nothing else in the library depends on this package.
"""
