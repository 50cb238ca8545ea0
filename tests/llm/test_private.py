"""Personal data, against the plain patterns and on made-up documents that give values away."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lodgeline.llm import private

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {"email": (EMAIL, lambda m: True), "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (CARD, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (PHONE, lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in tests.items() for m in re.finditer(pattern, text) if good(m)]


def test_formats_match_the_plain_patterns():
    choice = random.Random(8)
    # Values made up for the test, cut and joined at random.
    parts = ["a.b@c.example.org", "@", "x@y", ".com", "192.168.0.1", "1.2.3", ".4", "4539 1488 0343 6467", "4539148803436467",
             "-", " ", "+1 (555) 010-9999", "+", "é", "_", "007", "(", "word", "256.1.1.1", "\n"]
    for _ in range(3000):
        text = "".join(choice.choices(parts, k=choice.randint(0, 9)))
        assert private.find_formats(text) == by_hand(text), text
    assert private.find_formats(None) == []


@pytest.mark.parametrize("run", ["a", "1", "1.", "@", "+1", "a@", "1 ", "a@b."])
def test_long_runs_take_one_pass(run):
    private.find_formats(run * 300_000)


def test_words_that_give_a_value_away_are_found_and_blanked(spark):
    choice = random.Random(9)
    words = ["".join(choice.choices("abcdefgh", k=4)) for _ in range(60)]
    prose = lambda n: " ".join(choice.choices(words, k=n))
    # Made up for the test: one name stands only beside one address, and one text with another address is copied.
    rows = [(i, f"{prose(20)} Quillon <q@mail.example> {prose(20)}") for i in range(6)]
    copied = f"{prose(20)} Zebulon <z@mail.example> {prose(20)}"
    rows += [(10 + i, copied) for i in range(6)] + [(100 + i, prose(40)) for i in range(200)] + [(998, None), (999, "")]
    frame = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in private.find_private(frame).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        terms = [text[t.start:t.end] for t in found[doc_id].terms or []]
        assert terms == (["Quillon"] if doc_id < 10 else [])
        assert len(found[doc_id].spans) == (doc_id < 100)
    clean = {r.doc_id: r for r in private.sanitise(frame).collect()}
    assert clean[0].text == rows[0][1].replace("Quillon", "").replace("q@mail.example", "[email]") and clean[0].spans == "kept"
    assert all(clean[doc_id].text == text for doc_id, text in rows if doc_id >= 100)


def test_report_of_all_documents(spark, tmp_path):
    # Made up for the test.
    texts = ["Mail a@b.example or call +1 555 010 9999, not a@b.example.", "nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in private.find_in_documents(spark, str(tmp_path)).collect()}
    places = ",".join(f"{kind}:{start}:{end}" for kind, start, end in by_hand(texts[0]))
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone, rows[0].spans) == (2, 0, 0, 1, places)
    assert rows[0].base_sha256 == hashlib.sha256(places.encode()).hexdigest()
    assert rows[1].spans == rows[2].spans == "" and rows[2].n_email == 0


def test_an_empty_table_gives_no_rows(spark):
    assert private.find_private(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
