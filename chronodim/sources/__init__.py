"""Readers for the stored tables and the storage listing."""
