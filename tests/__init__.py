"""Tests for the docketlake package."""
