"""Readers: file tables, folders, message topics and relational databases."""
