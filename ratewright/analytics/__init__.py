"""Actuarial reports on the exhibit data: ratios, large losses, development and retention."""
