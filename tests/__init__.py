"""Tests for the isotherm package."""
