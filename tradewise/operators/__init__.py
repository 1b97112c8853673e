"""Relational building blocks shared by several reports."""
