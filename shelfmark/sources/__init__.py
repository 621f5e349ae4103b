"""Readers and writers: tables, catalog dumps, request files, reports and exports."""
