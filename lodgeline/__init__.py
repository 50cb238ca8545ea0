"""lodgeline: a Spark engine for crawled hotel-listing sites.

It turns a snapshot of fetched pages into a typed hotel table (sitemap, country,
city, hotel and review pages), answers ranked full-text searches over stored hotel
documents, shapes results for display, and reports crawl activity in batch and
streaming form. Every job is a function from DataFrames (or a data folder) to a
DataFrame; see the README for the list.
"""

__version__ = "0.1.0"
