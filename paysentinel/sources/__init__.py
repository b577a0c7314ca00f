"""Readers and writers: landed topic tables, changelogs, streams and sinks."""
