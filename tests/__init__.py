"""Tests for the meterline package."""
