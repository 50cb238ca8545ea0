"""html_select: CSS selection over a table of pages.

Each page is parsed once, in an Arrow batch on the executor that holds it, and
every named selector is applied to the same tree. The result replaces the HTML
column with one array column per selector name, each element a struct of

* ``text``: text before the element's first child, entities decoded, null when empty;
* ``attrs``: the element's attributes (first occurrence of a name wins);
* ``full_text``: all text inside the element with tags removed, filled only for
  the names listed in ``full_text`` (it is the costly part).

Everything else in the input passes through untouched, so filters and projections
belong before this step (it is opaque to the optimizer) and the HTML column should
be dropped right after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lodgeline.functions.html import Selector, parse_html, select_all
from lodgeline.session import ship_package

MATCH_TYPE = T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("full_text", T.StringType()),
]))

_ARROW_MATCH = pa.list_(pa.struct([
    pa.field("text", pa.string()),
    pa.field("attrs", pa.map_(pa.string(), pa.string())),
    pa.field("full_text", pa.string()),
]))

# Pages whose matches are held in Python at a time; batches arrive with as many rows as the session allows.
PAGES_AT_ONCE = 128


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _select_batches(batches: Iterator[pa.RecordBatch], html_col: str,
                    selectors: dict[str, str], full_text: frozenset[str],
                    keep: list[str]) -> Iterator[pa.RecordBatch]:
    compiled = {name: Selector(text) for name, text in selectors.items()}
    for batch in _slices(batches):
        pages = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
        found: dict[str, list] = {name: [] for name in compiled}
        for doc in pages:
            if doc is None:
                for name in compiled:
                    found[name].append(None)
                continue
            matches = select_all(parse_html(doc), compiled)
            for name, elements in matches.items():
                want_text = name in full_text
                found[name].append([
                    {
                        "text": el.text,
                        "attrs": list(el.attrs.items()),
                        "full_text": el.all_text() if want_text else None,
                    }
                    for el in elements
                ])
        arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
        arrays += [pa.array(found[name], type=_ARROW_MATCH) for name in compiled]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + list(compiled))


def html_select(pages: DataFrame, selectors: Mapping[str, str], html_col: str = "html",
                full_text: Iterable[str] = ()) -> DataFrame:
    """Apply named CSS selectors to every page of ``pages``.

    A null page gives null arrays; a page without matches gives empty arrays.
    """
    selectors = dict(selectors)
    for text in selectors.values():
        Selector(text)  # fail on the driver, not in a task, for unsupported selectors
    full = frozenset(full_text)
    keep = [c for c in pages.columns if c != html_col]
    schema = T.StructType(
        [f for f in pages.schema.fields if f.name != html_col]
        + [T.StructField(name, MATCH_TYPE) for name in selectors]
    )

    def run(batches):
        return _select_batches(batches, html_col, selectors, full, keep)

    ship_package(pages.sparkSession)
    return pages.mapInArrow(run, schema)
