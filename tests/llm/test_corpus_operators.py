"""Corpus operators on small made-up rows: nulls, empty and repeated texts, clashing columns."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgeline.llm import fingerprints, html, licenses, lines, near, packing, pieces, quality, sharding, urls
from lodgeline.llm.text import bind, shingle_hashes, words

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]


def prose(n_words: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=n_words)) + "."


BASE = prose(120)
# Made up for the test: copies, an edited copy, odd and empty texts.
TEXTS = [BASE, BASE, BASE.replace(BASE.split()[60], "changed", 1), prose(80), "", None, "three short words", "  \n\t ",
         "All rihgts reserved.\n" + prose(50), prose(3000)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", "made-up", len(text or ""), "kept as it is") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string")


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{path}/documents.parquet")
    return path


def repeated_by_hand(text: str) -> int:
    tokens = text.split()
    runs = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)})


def test_quality_counts_words_in_repeated_runs(spark):
    phrase = "one two three four five six "
    texts = [phrase * 2 + prose(20), prose(30), "a " * 40, phrase + "x " + phrase + "y " + phrase]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = frame.select("i", quality.judge(F.col("text")).alias("found")).orderBy("i").collect()
    assert [r.found.n_repeat_words for r in found] == [repeated_by_hand(t) for t in texts]


def test_quality_keeps_prose_and_drops_menus_and_failing_lines(spark, documents):
    menu = "Home | News | Sport | Help\n" * 6
    rows = spark.createDataFrame([(1, menu), (2, prose(40) + "\nThis site uses cookies.\n" + prose(40)), (3, None)],
                                 "doc_id long, text string")
    kept = quality.keep_good(rows).collect()
    assert [r.doc_id for r in kept] == [2] and "cookies" not in kept[0].text
    assert quality.keep_good(documents).columns == documents.columns
    assert {r.doc_id for r in quality.keep_good(documents).collect()} == {0, 1, 2, 3, 8, 9}


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark):
    keys = spark.range(5000).select(F.col("id").alias("doc_id"))
    placed = keys.select("doc_id", sharding.jump_shard(F.col("doc_id"), 7).alias("shard"),
                         sharding.jump_shard(F.col("doc_id"), 8).alias("grown"))
    moved = placed.filter("shard != grown")
    assert moved.filter("grown != 7").isEmpty() and 400 < moved.count() < 850
    numbered = sharding.number_rows(placed, "shard", ["doc_id"]).groupBy("shard").agg(
        F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("n")).collect()
    assert len(numbered) == 7 and all(r.low == 0 and r.high == r.n - 1 for r in numbered)


def test_fingerprints_estimate_the_shared_part(spark, folder):
    rows = {r.doc_id: r for r in fingerprints.compare_edits(spark, folder).collect()}
    assert len(rows) == len(TEXTS) and rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1.0
    assert abs(rows[9].near_edited - 1 / 3) < 0.35 and rows[4].n_chars == 0


def test_merged_sketches_equal_those_of_both_texts(spark):
    rows = [(i, prose(draw), prose(5 + draw)) for i, draw in enumerate([5, 5, 6, 6, 7, 8, 30, 200] * 5)]
    frame = spark.createDataFrame(rows, "i int, a string, b string")

    def hashes(name):
        return bind(words(F.col(name)), lambda tokens: shingle_hashes(tokens))

    found = frame.select(fingerprints.merge_sketches(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))).alias("merged"),
                         F.array_union(hashes("a"), hashes("b")).alias("all")).collect()
    threshold = -(2**63) + fingerprints.FRACTION * 2**64
    for row in found:
        assert row.merged == (sorted(h for h in row.all if h < threshold) or [min(row.all)])


def test_containment_of_a_short_text_in_a_long_one(spark):
    text = prose(6000)
    frame = spark.createDataFrame([(" ".join(text.split()[:1000]), text)], "part string, whole string")
    part, whole = fingerprints.sketch(F.col("part")), fingerprints.sketch(F.col("whole"))
    found = frame.select(fingerprints.containment(part, whole), fingerprints.containment(whole, part)).first()
    assert found[0] == 1.0 and abs(found[1] - 1 / 6) < 0.05


def test_url_rules_and_unwanted_hosts(spark, tmp_path):
    # Addresses made up for the test.
    good = [f"https://www.{w}.example.com/en/{i}" for i, w in enumerate(VOCABULARY[:150])]
    urls_ = [*good, *[f"https://casino-{w}.example.com/win/{i}" for i, w in enumerate(VOCABULARY[:20])],
             "http://A.Example.NET/en/1?x", "http://b.example.net/fr/1", None, "no address"]
    spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: r for r in urls.filter_pages(spark, str(tmp_path)).collect()}
    assert all(rows[i].verdict == "allow" for i in range(150)) and all(rows[i].verdict == "block" for i in range(150, 170))
    assert (rows[170].host, rows[170].path, rows[170].rule, rows[170].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (rows[171].rule, rows[171].verdict) == ("net/", "block")
    assert (rows[172].host, rows[173].path, rows[173].rule) == ("", "", None)


def test_notices_are_found_with_edits():
    assert licenses.find_notices(None) == (0, [])
    n_words, places = licenses.find_notices("So: all rihgts reserved; cc-by 4.0")
    assert n_words == 8
    assert [(p["label"], p["first_word"], p["last_word"], p["edits"]) for p in places] == [("reserved", 1, 3, 2), ("cc-by", 4, 5, 0)]


@pytest.mark.parametrize("text, labels", [
    ("licenced under CC BY-NC", {"cc-by", "cc-by-nc"}), ("GNU Leser General Public License", {"gpl", "lgpl"})])
def test_edited_notices_stand_beside_the_phrases_in_them(text, labels):
    # Misspelt for the test.
    assert {p["label"] for p in licenses.find_notices(text)[1]} == labels


def test_long_notices_allow_edits_by_their_length():
    # Reworded for the test.
    text = "Permission is hereby granted, free of charge, to anyone obtaining a copy of this"
    assert [(p["label"], p["first_word"], p["last_word"], p["edits"]) for p in licenses.find_notices(text)[1]] == [("mit", 0, 11, 6)]
    assert licenses.find_notices("Permission is granted to make a copy")[1] == []


@pytest.mark.parametrize("text", [
    "Apache License, Version 1.1", "Mozilla Public License Version 1.1", "released under the BSD license", "licensed under CC BZ-ND"])
def test_notices_of_other_licences_are_not_taken(text):
    # Made up for the test.
    assert licenses.find_notices(text)[1] == []


def test_notices_match_an_edit_table():
    def fewest(notice: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, c in enumerate(notice, 1):
            last, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
        return min(row)

    draw = random.Random(11)
    for notice in ("gnu general public license", "creative commons attribution", "released into the public domain"):
        for _ in range(40):
            edited = list(notice)
            for _ in range(draw.randint(0, 5)):
                edited[draw.randrange(len(edited))] = draw.choice(["", "q", "zz"])
            text = f"some words {''.join(edited)} more words"
            found = [p["edits"] for p in licenses.find_notices(text)[1] if p["notice"] == notice]
            edits = fewest(notice, f" {text} ")
            assert found == ([edits] if edits <= len(notice) // licenses.CHARACTERS_PER_EDIT else []), text


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='ad'>Buy this now and save a lot of money.</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text."
            "<p>Yes.</p></article><div class=comments><p>Nice one, thanks for sharing it.</p></div><footer>&copy; me</footer>")
    tree = html.train_tree(spark)
    assert html.main_text(page, tree) == "A & B\nFirst bold text.\nYes."
    assert html.main_text(None, tree) == "" == html.main_text("<", tree).strip("<")


def test_regions_end_after_many_unclosed_elements():
    menu = "<ul class=menu>" + "<li><a href=/>Item</a>" * 200 + "</ul>"
    article = "<article>" + "<p>Text" * 200 + "</article>"
    blocks = html.text_blocks(f"{menu}<div>After the menu</div>{article}<div>After the article</div>")
    assert [region for text, region, *_ in blocks if text.startswith("After")] == [0, 0]


@pytest.mark.parametrize("page", [
    "<article>{text}</article><ul><li class='comment'><article class='comment-body'>{other}</article></ul>",
    "<header>{other}</header><article><header>{text}</header></article>",
    "<div class='content no-sidebar'>{text}</div><div class='sidebar-left'>{other}</div>",
    "<div data-x=it's>{text}</div><div class=comments title='a > b'>{other}</div>",
    "<form id=page><nav>{other}</nav><main>{text}</main></form>"])
def test_main_text_in_common_markup(spark, page):
    text, other = "These words belong to the article on this page, all of them.", "Nice one, thanks a lot for sharing all of this here."
    assert html.main_text(page.format(text=text, other=other), html.train_tree(spark)) == text


def test_text_goes_on_after_an_inline_element_set_apart(spark):
    tree = html.train_tree(spark)
    rest = "and the rest of this sentence belongs to the text as well"
    for aside in ("<a class='related' href=/>this</a>", "<span class=comment><span>so</span> <b>they</b> say</span>"):
        assert html.main_text(f"<article><p>See {aside} {rest}.</p></article>", tree) == f"See {rest}."
        assert html.main_text(f"<div>See {aside} {rest}<br>{rest}.</div>", tree) == f"See {rest} {rest}."
    # Closing tags out of order: a block left open inside an inline element keeps its own region.
    blocks = html.text_blocks("<b><div class=comments></b>Nice</div><a class=related><p>More</a>text</p>")
    assert [block[:2] for block in blocks] == [("Nice", -1), ("More", -1), ("text", 0)]


def test_pieces_agree_with_the_original_library():
    tokenizer, original = (load(pieces.default_model()) for load in (pieces.load_tokenizer, pieces.load_original))
    for text in [t or "" for t in TEXTS] + ["a  b   c" + " " * 37 + "d", "<s> é 漢字 😀", "<0x0A>\n"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == original.encode(text) and tokenizer.decode(ids, skip_special_tokens=False) == text


def test_encoded_texts_leave_python_a_few_at_a_time():
    encode, original = (load(pieces.default_model()) for load in (pieces.verified_encoder, pieces.load_original))
    texts = [f"many words {i} " * 100 for i in range(300)]
    found = list(encode.func(iter([pa.array(texts)])))
    assert max(len(part) for part in found) < 100
    assert [row for part in found for row in part.to_pylist()] == [
        {"ids": original.encode(text), "round_trip": True, "parity": True} for text in texts]


def test_packing_covers_every_id_once(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    found = packing.pack(documents, packing.default_tokenizer()).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(TEXTS):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in [p for p in found if p.doc_id == doc_id]:
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(part) and piece.doc_tokens == len(ids)
            at += piece.length
        assert at == len(ids)
    places = sorted((p.sequence_id, p.offset, p.length) for p in found)
    assert all(a[0] * 2048 + a[1] + a[2] == b[0] * 2048 + b[1] for a, b in zip(places, places[1:]))


def test_added_tokens_in_texts_keep_their_ids():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    # Made up for the test: texts that hold the string of a special token.
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>\n  x", "a  <|endoftext|>  b <|endoftext|", "it's<|endoftext|>'s"):
        assert packing.encode_text(path, text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert 50256 in packing.encode_text(path, "<|endoftext|>")


def test_very_long_runs_of_blanks_are_encoded():
    from tokenizers import Tokenizer

    path, text = packing.default_tokenizer(), "one" + " " * 1_000_000 + "two"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.encode_text(path, text) == ids == packing.encode_text(path, text, plain=True)


def test_passages_recur_from_two_documents_on(spark):
    passage, short = prose(60), prose(20)
    rows = [(i, f"{prose(30)}\n{passage}\n{short}") for i in range(2)]
    kept = {r.doc_id: r.text for r in lines.drop_recurring(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {0: rows[0][1], 1: rows[1][1].replace(f"{passage}\n", "")}


def test_lines_that_only_partly_agree_are_kept(spark):
    start, row = prose(15).rstrip("."), "7 days 1 2 3 4 5"
    # Lines that share one stretch of four, rows of different numbers, and one row of the same numbers.
    rows = [(i, f"{start} {prose(45)}\n{i} {i + 1} {i + 2} {i + 3} {i + 4}\n{row}") for i in range(12)]
    # A row that is repeated as a whole counts once.
    frame = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in lines.drop_recurring(frame).collect()}
    assert kept == {i: text if i == 0 else text.replace(f"\n{row}", "") for i, text in rows}


def test_recurring_lines_stay_in_one_document(spark):
    passage, notice = prose(60), "Call 555 for more of this"
    rows = [(i, f"{prose(30)}\n{passage}\n{notice.replace('555', str(i))}") for i in range(12)] + [(99, None), (98, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in lines.drop_recurring(frame).collect()}
    assert kept[0] == rows[0][1] and len(kept) == 14
    assert all(kept[i] == rows[i][1].split("\n")[0] for i in range(1, 12))


@pytest.mark.parametrize("shortest", [60, 42])
def test_similar_documents_match_brute_force(spark, shortest):
    rows = []
    for _ in range(12):
        tokens = prose(60).split()
        for _ in range(6):
            copy = list(tokens)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(60)] = random.choice(VOCABULARY)
            rows.append((len(rows), " ".join(copy[:random.randint(shortest, 60)])))
    rows += [(len(rows) + i, text) for i, text in enumerate(["", None, "A b", "a B"])]
    sets = [{tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} if (t := (text or "").lower().split()) else set() for _, text in rows]
    group = list(range(len(rows)))
    before = None
    while group != before:
        before = list(group)
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 75 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    found = near.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n, r.component) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_shingles_of_a_very_long_text_are_counted_exactly(spark):
    # Among so many shingles, some agree in their short hashes.
    numbers = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("array_join(sequence(1, 3000000), ' ')").alias("text"))
    assert [r.n for r in near.similar_groups(numbers).collect()] == [3_000_000 - 4]


def test_many_dropped_lines_of_one_document(spark):
    row = spark.range(1).select(F.expr("array_join(sequence(0, 79999), '\n')").alias("text"),
                                F.expr("filter(sequence(0, 79999), i -> i % 1000 != 7)").alias("dropped"))
    left = row.select(lines.remaining(F.col("text"), F.col("dropped"))).first()[0]
    assert left == "\n".join(str(i) for i in range(7, 80000, 1000))


def test_empty_tables(spark, documents):
    none = documents.filter("false")
    assert quality.keep_good(none).isEmpty() and lines.drop_recurring(none).isEmpty()
    assert near.keep_one(none).isEmpty() and packing.pack(none, packing.default_tokenizer()).isEmpty()
