"""Readers and writers for the formats the jobs exchange."""
