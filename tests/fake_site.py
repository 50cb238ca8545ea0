"""A tiny made-up listing site as site_pages rows, for crawl tests.

Every page, URL and value here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

ORIGIN = "https://stay.test"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def sitemap(countries: list[tuple[str, str]]) -> str:
    items = "".join(f'<li><a class="dest-sitemap__country-anchor" href="{h}">{label}</a></li>\n'
                    for label, h in countries)
    return f"<html><body><ul>\n{items}</ul></body></html>"


def listing(name: str, anchors: list[str]) -> str:
    return (f'<html><body><a name="{name}"></a><h3>List</h3><div class="general"><ul>\n'
            + "".join(f"<li>{a}</li>\n" for a in anchors)
            + '</ul></div><a name="other"></a><h3>Other</h3><div class="general">'
              '<a href="/decoy.en-gb.html">Decoy</a></div></body></html>')


def hotel_page(lat="48.5", lon="2.25", ratings=("8.5", "8.5"), address="1 Main Street",
               pictures=("a", "b"), price_line="Prices start at US$120 per night",
               description="<p>Nice &amp; quiet.</p>\n<p>Second line</p>", reviews_href="/reviews/h1.html") -> str:
    parts = ["<html><head><script>"]
    if lat is not None:
        parts.append(f"booking.env.b_map_center_latitude = {lat};")
    if lon is not None:
        parts.append(f"booking.env.b_map_center_longitude = {lon};")
    parts.append("</script></head><body>")
    if ratings:
        parts.append(f'<span class="average">{ratings[0]}</span>')
        for r in ratings[1:]:
            parts.append(f'<div itemprop="ratingValue">{r}</div>')
    if address is not None:
        parts.append(f'<span class="hp_address_subtitle">{address}</span>')
    for p in pictures:
        parts.append(f'\n<img src="https://cf1.imgstay.example/images/hotel/max1024x768/{p}.jpg">')
    parts.append("\n")
    if price_line:
        parts.append(f"<p>{price_line}</p>\n")
    if description is not None:
        parts.append(f'<div class="hotel_description_wrapper_exp">{description}</div>')
    if reviews_href is not None:
        parts.append(f'<a class="show_all_reviews_btn" href="{reviews_href}">All</a>')
    parts.append("</body></html>")
    return "".join(parts)


def review_page(total="\n7.5\n", grades=None, breakdown=True) -> str:
    grades = grades if grades is not None else {
        "hotel_clean": "8.0", "hotel_comfort": "7.5", "hotel_location": "9.0", "hotel_services": "6.5",
        "hotel_staff": "8.5", "hotel_value": "7.0", "hotel_wifi": "6.0"}
    total_html = (f'<div id="review_list_main_score" class="review_list_score">{total}</div>'
                  if total is not None else "")
    attrs = " ".join(f'data-{k}="{v}"' for k, v in grades.items())
    bd = f'<ul id="review_list_score_breakdown" {attrs}><li>x</li></ul>' if breakdown else ""
    return f"<html><body>{total_html}{bd}</body></html>"


def rows(pages: dict[str, str | None], start_id: int = 1) -> list[tuple]:
    """site_pages rows: a None body is a request that raised (no status)."""
    out = []
    for i, (path, html) in enumerate(pages.items()):
        status = None if html is None else 200
        out.append((start_id + i, ORIGIN + path, T0 + dt.timedelta(minutes=i), status, html))
    return out
