"""Tests for the rentloom library."""
