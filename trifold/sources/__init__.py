"""Readers and writers of the line formats and of published outputs."""
