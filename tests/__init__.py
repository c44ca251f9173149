"""Tests for the wardflow package."""
