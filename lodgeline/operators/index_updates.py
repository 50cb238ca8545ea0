"""A search index that takes changes: removed documents are marked, and only new ones are indexed.

The index of the stored documents stays as it was written. Beside it lies a folder of changes, to
which every refresh adds one generation: the postings of new documents, the marks of the documents
they replace, and by how much term and field statistics changed. Reading puts all of it together
into an index like any other. Each posting belongs to a generation, and a mark names the
generation it removes, so a document may be replaced again and again.

New documents are named by their url, stored ones by their ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.operators.search import (
    SEARCH_FIELDS,
    SearchIndex,
    build_postings,
    field_lengths,
    stats_from_postings,
    term_stats_from_postings,
)
from lodgeline.session import materialize, path_exists

TABLES = {
    "documents": "doc_id string, url string, content long",
    "postings": "doc_id string, field string, term string, tf int, dl int",
    "removed": "doc_id string, of int",
    "term_stats": "field string, term string, df long",
    "field_stats": "field string, n long, tokens long",
}


class ChangedIndex:
    """The index ``base`` of ``docs`` together with the changes stored at ``path``."""

    def __init__(self, base: SearchIndex, docs: DataFrame, path: str):
        self.base, self.docs, self.path = base, docs, path
        self.spark = docs.sparkSession

    def _stored(self, table: str) -> DataFrame:
        schema = f"{TABLES[table]}, generation int"
        path = f"{self.path}/{table}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _last(self) -> int:
        """The last complete generation: a refresh writes its documents when all else is stored."""
        return self._stored("documents").agg(F.max("generation")).first()[0] or 0

    def _changes(self, table: str) -> DataFrame:
        return self._stored(table).filter(F.col("generation") <= self._last())

    def _add(self, rows: DataFrame, table: str, generation: int) -> None:
        names = [part.split()[0] for part in TABLES[table].split(", ")]
        rows.select(*names).write.mode("overwrite").parquet(f"{self.path}/{table}/generation={generation}")

    def _living(self, rows: DataFrame) -> DataFrame:
        """``rows`` (doc_id, generation, ...) of documents that no later generation has removed."""
        removed = self._changes("removed").select("doc_id", F.col("of").alias("generation"))
        return rows.join(removed, ["doc_id", "generation"], "left_anti")

    def documents(self) -> DataFrame:
        """``(doc_id, url, content, generation)`` of every indexed document; stored ones have no content hash."""
        stored = self.docs.select(F.col("doc_id").cast("string"), "url", F.lit(None).cast("long").alias("content"), F.lit(0).alias("generation"))
        return self._living(stored.unionByName(self._changes("documents")))

    def _stored_postings(self, documents: DataFrame, how: str) -> DataFrame:
        """Postings of the base index joined to ``documents`` (doc_id, generation) by ``how``, with text ids.

        Base postings are stored in buckets by their own ids. Joined by these they stay where they
        are: only the documents' ids are moved, and looked up without sorting the postings.
        """
        id_type = self.base.postings.schema["doc_id"].dataType
        ids = documents.filter("generation = 0").select(F.col("doc_id").try_cast(id_type).alias("doc_id"))
        return (self.base.postings.join(ids.hint("shuffle_hash"), "doc_id", how)
                .withColumns({"doc_id": F.col("doc_id").cast("string"), "generation": F.lit(0)}))

    def postings(self) -> DataFrame:
        removed = self._changes("removed").select("doc_id", F.col("of").alias("generation"))
        return self._stored_postings(removed, "left_anti").unionByName(self._living(self._changes("postings")))

    def refresh(self, hotels: DataFrame) -> bool:
        """Let ``hotels`` (one row per url) replace all indexed documents of their urls; say whether anything changed.

        Hotels indexed before with the same texts are left alone.
        """
        fresh = hotels.select("url", *SEARCH_FIELDS, F.xxhash64(*SEARCH_FIELDS).alias("new_content"))
        indexed = self.documents()
        same = (F.col("doc_id") == F.col("url")) & F.col("content").eqNullSafe(F.col("new_content"))
        met = materialize(indexed.join(fresh.select("url", "new_content"), "url").withColumn("same", same), "replaced-documents")
        added = materialize(fresh.join(met.filter("same"), "url", "left_anti"), "new-documents")
        removed = met.filter("not same").select("doc_id", F.col("generation").alias("of"))
        if added.isEmpty() and removed.isEmpty():
            return False
        last = self._last()
        gained = materialize(build_postings(field_lengths(added, "url")), "new-postings")
        # Only living documents are replaced, so their postings are living ones too.
        replaced = removed.select("doc_id", F.col("of").alias("generation"))
        lost = materialize(self._stored_postings(replaced, "left_semi").unionByName(
            self._changes("postings").join(replaced, ["doc_id", "generation"], "left_semi")), "removed-postings")
        for table, stats, values in (("term_stats", term_stats_from_postings, ["df"]), ("field_stats", stats_from_postings, ["n", "tokens"])):
            more, less = stats(gained), stats(lost)
            self._add(more.unionByName(less.withColumns({value: -F.col(value) for value in values})), table, last + 1)
        self._add(gained, "postings", last + 1)
        self._add(removed, "removed", last + 1)
        # A refresh that stops before this doesn't count, and is done again under the same number.
        self._add(added.select(F.col("url").alias("doc_id"), "url", F.col("new_content").alias("content")), "documents", last + 1)
        return True

    def read(self) -> SearchIndex:
        """The index as it stands, with text ids."""
        terms = (self.base.term_stats.select("field", "term", "df").unionByName(self._changes("term_stats").drop("generation"))
                 .groupBy("field", "term").agg(F.sum("df").alias("df")).filter("df > 0"))
        fields = (self.base.field_stats.select("field", "n", "tokens").unionByName(self._changes("field_stats").drop("generation"))
                  .groupBy("field").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens")).filter("n > 0")
                  .withColumn("avgdl", F.col("tokens") / F.col("n")))
        return SearchIndex(self.postings().drop("generation"), fields, terms)
