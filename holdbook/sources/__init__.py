"""Readers for landing files and tables, and writers for the warehouse."""
