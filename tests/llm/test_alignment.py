"""Alignment of two tokenizers, against a plain search for shared ends."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from lodgeline.llm import alignment, packing, pieces

# Made up for the test: accents, runs of blanks, other scripts, special tokens as plain text, odd texts.
TEXTS = ["The cat sat on the mat, unbelievably.", "The cat sat on the mat, unbelievably.", "", None, " ", "\n\n",
         "a  b   c" + " " * 40 + "d", "Déjà vu à l'été 漢字 😀", "<|endoftext|> <s> </s> <0x0A>", "x" * 500, "word " * 3000]


def groups_by_hand(text: str | None) -> tuple[list, list, list]:
    path, model = packing.default_tokenizer(), pieces.default_model()
    spell_a, spell_b, _, _ = alignment._spellings(path, model)
    if not text:
        return [], [], []
    a, b = packing.encode_text(path, " " + text, plain=True), pieces.load_original(model).encode(text)
    ends_a, ends_b = (np.cumsum([len(spelling[i]) for i in ids]).tolist() for ids, spelling in ((a, spell_a), (b, spell_b)))
    groups, from_a, from_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[from_a:to_a], b[from_b:to_b]))
        from_a, from_b = to_a, to_b
    return a, b, groups


def test_groups_and_link_counts_match_a_plain_search(spark):
    documents = spark.createDataFrame([(i, text, "kept out") for i, text in enumerate(TEXTS)], "doc_id long, text string, a_ids string")
    rows = alignment.describe(alignment.align(documents, packing.default_tokenizer(), pieces.default_model())).collect()
    expected = [groups_by_hand(text) for text in TEXTS]
    links = Counter((a[-1], b[-1]) for *_, groups in expected for a, b in groups)
    highest = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        a, b, groups = expected[row.doc_id]
        own = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(groups))
        assert row.n_best == sum(links[pair] == highest[pair[1]] for pair in own)
        assert row.count_sum == sum(links[pair] for pair in own)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_shared_ends_of_random_cuts():
    numbers = np.random.default_rng(3)
    for share in (0.05, 0.5, 0.95):
        a, b = (np.flatnonzero(np.r_[True, numbers.random(3000) < share, True]) for _ in range(2))
        cuts_a, cuts_b = alignment.shared_ends(a, b, np.array([0, a[-1]]))
        assert a[cuts_a].tolist() == b[cuts_b].tolist() == np.intersect1d(a, b).tolist()


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.describe(alignment.align(none, packing.default_tokenizer(), pieces.default_model())).isEmpty()
