"""Scheduled and on-demand jobs that read the source tables and write outputs."""
