"""Quality rules: clean documents line by line, then reject those that lost too much.

Every line with a word is tested for punctuation (too many marks that prose does not
use), navigation (words strung together by separators) and boilerplate (notices that
sites add to every page). Failing lines go; a document stays when what is left holds
enough of its text. Documents with very few words, or mostly made of repeated runs of
words, are rejected before that.

Null and blank texts have no words and are rejected. Repeated rows are judged alike. Very
long texts take time in proportion to n log n of their words. Columns beyond the text
pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm.text import BLANKS, SHINGLE_WORDS, bind, read_corpus, shingle_hashes, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document is rejected when its failing lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.5

# Marks that running text hardly uses.
SYMBOLS = r"[#*$%&|<>]"
# A line fails with more of these marks than one per ten characters.
ODD_MARKS = r"[#*$%&|<>{}\[\]=_~^\\!]"
MARKS_PER_CHARACTER = 0.1
# Separators between the entries of a menu or a breadcrumb trail; a line with a separator
# for every three words or fewer, and three separators at least, is navigation.
SEPARATOR = r"(?:^|\s)[|»›>•·/](?=\s|$)"
ANY_MARK = r"[#*$%&|<>{}\[\]=_~^\\!»›•·/]"
# Notices that sites print on every page, matched in lines of up to 200 characters.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
               r"(?:we|site) uses? cookies|accept (?:all )?cookies|enable javascript|"
               r"sign up for our newsletter|subscribe to our newsletter|skip to (?:main )?content)\b")
BOILERPLATE_CHARACTERS = 200


def line_passes(line: Column) -> Column:
    """Whether a line stays: blank lines do, others must pass the three rules.

    Most lines hold none of the marks and skip the counting.
    """
    marks_fail = F.regexp_count(line, F.lit(ODD_MARKS)) > F.length(line) * MARKS_PER_CHARACTER
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    navigation = ((separators >= 3)
                  & (separators * 3 >= F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))))
    boilerplate = (F.length(line) <= BOILERPLATE_CHARACTERS) & line.rlike(BOILERPLATE)
    return ~((line.rlike(ANY_MARK) & (marks_fail | navigation)) | boilerplate)


def clean_text(text: Column) -> Column:
    """``text`` without its failing lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")


def repeated_words(runs: Column) -> Column:
    """Number of words inside runs of words that occur twice or more, first ones included.

    ``runs`` holds the hash of the run starting at each word, as a bound variable. Sorting
    hashes with their positions brings equal runs together; the repeated positions, in
    order again, are merged into covered stretches.
    """
    def repeated(pairs: Column) -> Column:
        def same_run(pair: Column, at: Column) -> Column:
            return pair["run"].eqNullSafe(F.get(pairs, at)["run"])

        return F.transform(F.filter(pairs, lambda pair, i: same_run(pair, i - 1) | same_run(pair, i + 1)),
                           lambda pair: pair["at"])

    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    covered = F.aggregate(
        F.sort_array(bind(placed, repeated)),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda state, at: F.struct(
            (at + SHINGLE_WORDS).alias("end"),
            (state["total"] + at + SHINGLE_WORDS - F.greatest(at, state["end"])).alias("total")),
        lambda state: state["total"])
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered)


def judge(text: Column) -> Column:
    """Measures, verdict and cleaned text of ``text``, as one struct.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line), ``n_repeat_words``,
    ``base_failed``, ``kept`` and ``cleaned`` (the text without its failing lines).
    """
    whole = F.coalesce(text, F.lit(""))
    counted = bind(words(whole), lambda tokens: F.struct(
        F.size(tokens).alias("n_words"),
        F.length(F.array_join(tokens, "")).alias("word_chars"),
        F.when(F.size(tokens) > SHINGLE_WORDS, bind(shingle_hashes(tokens), repeated_words))
        .otherwise(0).alias("n_repeat_words")))
    with_words = F.filter(F.split(whole, "\n"), lambda line: F.ltrim(line, F.lit(BLANKS)) != "")
    dup_lines = bind(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))

    def verdict(found: Column) -> Column:
        count, cleaned = found["count"], found["cleaned"]
        failed = ((count["n_words"] < MIN_WORDS)
                  | (count["n_repeat_words"] * 100 > count["n_words"] * MAX_REPEATED_PERCENT))
        lost = F.length(whole) - F.length(cleaned)
        return F.struct(
            count["n_words"].cast("long").alias("n_words"),
            count["word_chars"].cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            dup_lines.cast("long").alias("n_dup_lines"),
            count["n_repeat_words"].cast("long").alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (lost <= F.length(whole) * MAX_LOST_SHARE)).alias("kept"),
            cleaned.alias("cleaned"))

    return bind(F.struct(counted.alias("count"), clean_text(whole).alias("cleaned")), verdict)


def keep_good(documents: DataFrame) -> DataFrame:
    """Documents that pass, with cleaned ``text`` and its new length in ``n_chars``.

    Each document gives an array of one judgement, or none when rejected, so texts are
    judged once; a filter on the verdict would judge them again.
    """
    passed = F.filter(F.array(judge(F.col("text"))), lambda found: found["kept"])
    rows = documents.select(F.struct("*").alias("row"), F.explode(passed).alias("found"))
    replaced = {"text": F.col("found.cleaned"), "n_chars": F.length("found.cleaned").cast("long")}
    return rows.select(*[replaced.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = read_corpus(spark, data_dir, "documents")
    return documents.select("doc_id", judge(F.col("text")).alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.n_repeat_words", "found.base_failed", "found.kept")
