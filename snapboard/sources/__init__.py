"""Readers and writers at the edges of the jobs: tables, feed payloads, form exports."""
