"""Readers that parse stored feed payloads and legacy files into typed rows."""
