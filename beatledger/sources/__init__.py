"""Readers and writers for tables, text files, count files and job-managed directories."""
