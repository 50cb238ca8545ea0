"""The whole way from documents to packed sequences, and URL models on hosts they haven't seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from lodgeline.llm import urls


def test_pipeline_keeps_clean_documents_and_drops_what_repeats(spark, tmp_path):
    """Made-up documents: clean ones, near copies, a menu, a shared passage, odd and empty texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(4000)]

    def prose(n_words):
        return " ".join(rng.choices(vocabulary, k=n_words)) + "."

    passage, article = prose(60), prose(200)
    texts = {1: prose(150), 2: article, 3: article.replace(article.split()[100], "changed", 1), 4: article,
             5: "Home | News | Sport | Help\n" * 6, 6: f"{prose(150)}\n{passage}", 7: f"{prose(150)}\n{passage}",
             8: None, 9: "", 10: " \n\t", 11: prose(5000)}
    rows = [(i, text, "en", "made-up", len(text or ""), 7) for i, text in texts.items()]
    # Columns that the stages use for their own work must not clash with those of a table.
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "line_dedup", "near_duplicates", "packing"]
    lengths = {r.doc_id: r.ids for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("ids")).collect()}
    assert len(lengths.keys() & {2, 3, 4}) == 1
    assert lengths.keys() - {2, 3, 4} == {1, 6, 7, 11}
    # The shared passage stays with the first document only.
    assert lengths[7] < 0.85 * lengths[6]
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("ids")).collect()
    assert all(r.ids <= 2048 for r in sequences)


def test_url_model_knows_unwanted_hosts_it_has_not_seen(spark):
    """Half of the made-up hosts serve as examples; the others are only judged, and hold no word set off by a dot or hyphen."""
    rng = random.Random(8)
    good = ["garden", "museum", "library", "weather", "school", "travel", "kitchen", "history"]
    bad = ["casino", "poker", "jackpot", "slots"]

    def hosts(words, n):
        return {f"{rng.choice(words)}{rng.choice(words)}{rng.randrange(100)}.test" for _ in range(n)}

    known_good, known_bad = hosts(good, 150), hosts(bad, 150)
    new_good, new_bad = hosts(good, 60) - known_good, hosts(bad, 60) - known_bad
    rows = [(f"https://{host}/{page}", kind) for kind, group in
            (("good", known_good), ("bad", known_bad), ("new good", new_good), ("new bad", new_bad))
            for host in group for page in ("about", "en/12")]
    judged = urls.judge_urls(spark.createDataFrame(rows, "url string, kind string"),
                             F.col("host").isin(*known_good), F.col("host").isin(*known_bad)).collect()
    for kind, verdict in (("new good", "allow"), ("new bad", "block")):
        verdicts = [r.verdict.verdict for r in judged if r.kind == kind]
        assert verdicts.count(verdict) >= 0.95 * len(verdicts)
