"""Readers and writers: saved tables, saved API responses, snapshots and report files."""
