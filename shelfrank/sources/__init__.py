"""Scans of the rating tables, export parsing, versioned outputs and factor models."""
