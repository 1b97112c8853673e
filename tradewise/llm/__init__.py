"""Preparing text for language-model training: filters, deduplication, scans and encoding."""
