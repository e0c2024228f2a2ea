"""Exposure, premium and loss-ratio analytics for personal auto insurance, on Spark."""

from ratewright.plans.book import Book
from ratewright.plans.enrichment import Lookup, LookupFile
from ratewright.session import build_session
from ratewright.study import ClaimRule, OnLevelTable, Study

__all__ = [
    "Book",
    "ClaimRule",
    "Lookup",
    "LookupFile",
    "OnLevelTable",
    "Study",
    "build_session",
]
