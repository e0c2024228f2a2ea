"""Reusable DataFrame operators, parameterized by column name and free of insurance-specific logic."""
