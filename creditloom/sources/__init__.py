"""Readers, parsers and writers for tables, uploads, JSON requests and persisted state."""
