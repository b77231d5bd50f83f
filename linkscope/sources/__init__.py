"""Readers and writers: raw wiki tables, SQL dumps, the versioned table store and export sinks."""
