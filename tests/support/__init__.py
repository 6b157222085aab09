"""Naive reference implementations for the tests. They share no code with the library."""
