"""Sinks: idempotent keyed and append tables, files, topics, documents and hashes."""
