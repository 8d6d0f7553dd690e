"""Readers for the stored tables and the archive service."""
