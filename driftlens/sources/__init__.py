"""Readers and writers for the tables, folders and files that the jobs exchange."""
