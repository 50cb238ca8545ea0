"""Whole jobs over a data folder: the crawl, search batches, stored-document reports."""
