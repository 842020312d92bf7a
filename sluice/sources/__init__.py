"""Readers and writers: topics, landed files, area maps, score sheets, sinks."""
