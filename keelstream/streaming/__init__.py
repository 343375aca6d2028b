"""Structured Streaming forms of the jobs: stateful processors, stream readers and restartable runs."""
