"""Scheduled batch jobs that write to the lake."""
