"""Test suite for cartload."""
