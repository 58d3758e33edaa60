"""Readers, writers and input cleaning."""
