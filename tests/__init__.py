"""Tests for the tapcast library."""
