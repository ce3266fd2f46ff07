"""Readers and writers: tables, uploads, versioned storage and CSV export."""
