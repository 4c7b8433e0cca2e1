"""Summaries of the fact table, year-range merges, and the analyses built on them."""
