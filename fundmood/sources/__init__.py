"""Readers and writers for tables, landing directories and scratch storage."""
