"""Readers for input tables and writers for reports and result tables."""
