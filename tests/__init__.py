"""Test suite for eventquay."""
