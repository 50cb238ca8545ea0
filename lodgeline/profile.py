"""Where things are on a listing site: the selectors and patterns the crawl reads.

One :class:`SiteProfile` describes a site layout. The defaults below are the rules
of the layout this engine was built for; a different layout is a different profile,
not different code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from lodgeline.sources.tables import GRADE_COLUMNS


@dataclass(frozen=True)
class SiteProfile:
    # Sitemap path under each site origin.
    sitemap_path: str = "/destination.en-gb.html"
    # Listing anchors: countries on the sitemap, cities on a country page,
    # hotels on a city page.
    country_selector: str = "a.dest-sitemap__country-anchor"
    city_selector: str = "[name=cities] + h3 + .general a"
    hotel_selector: str = "[name=hotels] + h3 + .general a"
    # Countries per crawl chunk.
    countries_per_chunk: int = 9
    # Hotel pages are requested in this locale instead of the listed one.
    listed_locale: str = "en-gb"
    fetch_locale: str = "en-us"
    # Hotel page fields: regexes over the raw HTML and CSS selectors.
    latitude_pattern: str = r"booking.env.b_map_center_latitude = ([-\.\d]+)"
    longitude_pattern: str = r"booking.env.b_map_center_longitude = ([-\.\d]+)"
    rating_selector: str = 'span.average, span.js--hp-scorecard-scoreval, [itemprop="ratingValue"]'
    address_selector: str = "span.hp_address_subtitle"
    picture_pattern: str = r"https://.+\.imgstay\.example/images/hotel/max1024x768/.+\.jpg"
    price_pattern: str = r"start at U*S*(.+?) .+"
    price_prefix: str = "From "
    description_selector: str = "div.hotel_description_wrapper_exp"
    reviews_link_selector: str = "a.show_all_reviews_btn"
    # Review page fields.
    review_total_selector: str = "div#review_list_main_score.review_list_score"
    review_breakdown_selector: str = "ul#review_list_score_breakdown"
    grade_attribute_prefix: str = "data-"
    grades: tuple[str, ...] = field(default=GRADE_COLUMNS)
    # Name of the crawler's activity series.
    activity_measurement: str = "roomtrail_crawler_activity"


DEFAULT_PROFILE = SiteProfile()
