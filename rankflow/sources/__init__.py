"""Readers, parsers, validators and writers for the archive, landed files and lookups."""
