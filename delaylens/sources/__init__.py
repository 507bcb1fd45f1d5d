"""Readers and writers for raw exports, typed tables and job reports."""
