"""Token alignment against a merge by hand, on texts made up for the test."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidewater.llm.shared_tables import stored
from tidewater.llm.token_alignment import (
    BATCH_LINK_BYTES,
    aligned_tokens,
    byte_tokens,
    link_batches,
    merge_cuts,
    overlaps,
    piece_model,
    piece_tokens,
    with_pair_counts,
)
from tidewater.llm.tokens import LONGEST_TEXT, encoding, token_bytes, token_ids


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(text, a_path, b_path):
    """Groups and links of one text, walking along both token rows."""
    a, b = encoding(a_path).encode_ordinary(" " + text), piece_model(b_path).encode(text)
    a_end = np.cumsum([len(byte_tokens(a_path)[i]) for i in a])
    b_end = np.cumsum([len(piece_tokens(b_path)[i]) for i in b])
    links, groups, i, j, i0, j0 = [], [], 0, 0, 0, 0
    while i < len(a):
        links.append((a[i], b[j]))
        together = a_end[i] == b_end[j]
        i, j = i + (a_end[i] <= b_end[j]), j + (b_end[j] <= a_end[i])
        if together:
            groups.append(",".join(map(str, a[i0:i])) + "|" + ",".join(map(str, b[j0:j])))
            i0, j0 = i, j
    return ";".join(groups), links


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(size):
    rng = np.random.default_rng(3)
    a, b = (np.sort(np.append(rng.choice(499, 150, replace=False) + 1, 500)) for _ in range(2))
    ends = np.union1d(a, b)
    in_a, in_b, both = overlaps(a, b, size)
    assert (in_a == np.searchsorted(a, ends)).all() and (in_b == np.searchsorted(b, ends)).all()
    assert (both == np.isin(ends, np.intersect1d(a, b))).all()
    cut_a, cut_b = merge_cuts(a, b, size)
    assert (np.diff(cut_a + cut_b) <= size + 1).all() and (cut_a[-1], cut_b[-1]) == (len(a), len(b))


@pytest.mark.parametrize("common", [0, 20, 1 << 20])
def test_alignment_and_counts_equal_a_walk_along_both_rows(spark, vocabularies, common):
    # The last three have no tokens: a piece model takes U+2581 for a space.
    texts = ["It was the  best\n\nof times", "it was", "naïve 漢字 🙂\x00", "<|endoftext|> <s>", "it was", " ", "x" * 3000, "a▁b", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS links", "1 AS id")
    code = np.min_scalar_type(len(byte_tokens(vocabularies[0])) * len(piece_tokens(vocabularies[1])))
    aligned = stored(aligned_tokens(df, *vocabularies), "aligned")
    found = {r.id: r for r in with_pair_counts(aligned, code, len(piece_tokens(vocabularies[1])), common).collect()}
    wanted = {i: by_hand(t, *vocabularies) for i, t in enumerate(texts[:-3])}
    counts = Counter(link for _, links in wanted.values() for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (groups, links) in wanted.items():
        r = found[i]
        assert (r.groups, r.n_groups, r.n_links) == (groups, groups.count(";") + 1, len(links))
        assert (r.count_sum, r.n_best) == (sum(counts[x] for x in links), sum(counts[x] == highest[x[1]] for x in links))
    for i in (7, 8, 9):
        assert [*found[i]] == [i, 0, 0, 0, 0, "", 0, 0]


def test_links_are_looked_up_in_small_parts_of_a_batch():
    batch = pd.DataFrame({"id": range(40), "links": [b"", b"1234" * (BATCH_LINK_BYTES // 16)] * 20})
    parts = list(link_batches([batch]))
    assert pd.concat(parts).equals(batch) and len(parts) > 4
    assert max(part["links"].map(len).sum() for part in parts) <= BATCH_LINK_BYTES * 5 // 4


def test_no_texts_give_no_rows(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = stored(aligned_tokens(none, *vocabularies), "aligned")
    assert with_pair_counts(aligned, np.dtype(np.uint32), 32_000).collect() == []


def test_very_long_runs_of_blanks_have_tokens(vocabularies):
    path = vocabularies[0]
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_500_000):
        ids = token_ids(path, text)
        assert b"".join(byte_tokens(path)[i] for i in ids).decode() == text
        assert len(token_bytes(path, text)) == 4 * len(ids)
    text = "words <|endoftext|> and more  " * (LONGEST_TEXT // 20)
    short = text[: LONGEST_TEXT - 7]
    for plain in (True, False):
        assert token_ids(path, text, plain)[:90_000] == token_ids(path, short, plain)[:90_000]
