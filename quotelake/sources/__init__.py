"""Readers: tables, topics and the landed lake."""
