"""Readers and writers: raw extracts, CSV exports, versioned warehouse tables
and bounded batch export to an external store."""
