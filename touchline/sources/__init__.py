"""Readers and writers for season files, tables and scratch space."""
