"""Readers and writers: raw logs, the catalog, request payloads, monitoring tables and models."""
