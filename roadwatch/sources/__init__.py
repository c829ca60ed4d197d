"""Readers and writers for the tables, logs and files the jobs use."""
