"""Test suite for feedwarden."""
