"""Readers and writers: stored tables, uploaded CSV records and exports."""
