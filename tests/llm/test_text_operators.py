"""Text operators against brute force, on small rows made up for the tests."""

import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates as near_duplicates_module
from tidewater.llm import word_hashing
from tidewater.llm.decontamination import benchmark_matches, tile, without_benchmark_items
from tidewater.llm.line_templates import without_recurring_lines
from tidewater.llm.near_duplicates import families, matches_needed, near_duplicates, text_signatures
from tidewater.llm.personal_data import KINDS, redacted, with_personal_data
from tidewater.llm.quality_classifier import quality_posteriors, rate_without, site_sums
from tidewater.llm.quality_rules import judged_texts
from tidewater.llm.sharding import shard_by_bytes
from tidewater.llm.word_hashing import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact and edited copies, empty, null, short and very long ones."""
    rng = random.Random(5)
    out = []
    for _ in range(25):
        words = sentence(rng, rng.randrange(5, 120)).split()
        for _ in range(rng.randrange(1, 7)):
            copy = list(words)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(" ".join(copy))
    return [*out, None, "", " \n", "One", "one", "two words", sentence(rng, 30_000)]


def frame(spark, texts):
    rows = [(i, t, ["en", None][i % 2], "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def test_words_hash_alike_whatever_their_batch():
    words = "It was THE the thé\tend".split()
    alone = [h[0] for h in word_hashes(words)]
    together = list(word_hashes([None, " ".join(words), ""]))
    assert [len(x) for x in together] == [0, 6, 0] and list(together[1]) == alone
    assert alone[2] == alone[3] != alone[4]


def test_words_longer_than_a_chunk_count_as_one(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab é\n") * rng.randrange(1, 60) for _ in range(40)) for _ in range(30)] + ["x" * 700, " " + "y" * 99, "z" * 98 + " q"]
    whole = [list(h) for h in word_hashes(texts)]
    monkeypatch.setattr(word_hashing, "CHUNK_BYTES", 40)
    assert [list(h) for h in word_hashes(texts)] == whole
    assert [len(h) for h in whole] == [len(WORD.findall(t)) for t in texts]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(frame(spark, texts), shingle_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_shards_are_whole_even_and_gapless(spark, texts):
    df = frame(spark, [*texts[:-1], *["same"] * 200]).withColumn("shard", F.lit("clash"))
    rows = shard_by_bytes(df, "text", "doc_id", 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(df.count()))
    size = defaultdict(int)
    slots = defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == {0, 1, 2, 3} and max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_few_rows_of_unequal_size_are_sharded(spark):
    texts = [None, "", *("x" * 300 + str(k) for k in range(9)), "y" * 20_000]
    rows = shard_by_bytes(frame(spark, texts), "text", "doc_id", 3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(12)) and {r.shard for r in rows} <= {0, 1, 2}


def test_tiles_find_reordered_passages(spark):
    item = " ".join(f"w{i}" for i in range(30))
    words = item.split()
    turned = " ".join(["intro", *words[15:], "between", *words[:15], "end"])
    part = " ".join(["intro", *words[:12], "end"])
    items = spark.createDataFrame([(1, item), (2, None), (3, "the end")], "item_id long, text string")
    df = frame(spark, [turned, part, item.upper(), None, "", "the end"])
    found = {(r.doc_id, r.item_id): r.tiles for r in benchmark_matches(df, items).collect()}
    assert found == {(0, 1): 2, (2, 1): 1}
    assert {r.doc_id for r in without_benchmark_items(df, items).collect()} == {1, 3, 4, 5}
    a, b = word_hashes([item, turned])
    assert [(int(i), int(j), int(n)) for i, j, n in tile(a, b, 5)] in ([(0, 17, 15), (15, 1, 15)], [(15, 1, 15), (0, 17, 15)])


def longest_common_run(item, text):
    """By comparing all pairs of places; None marks a covered word."""
    best, above = 0, [0] * (len(text) + 1)
    for x in item:
        row = [0]
        for j, y in enumerate(text):
            row.append(above[j] + 1 if x == y and x is not None else 0)
        best, above = max(best, *row), row
    return best


def test_each_tile_is_the_longest_run_left():
    rng = random.Random(9)
    for _ in range(150):
        item = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(3, 40))]
        text = [rng.choice("abcd") for _ in range(rng.randrange(30))] + item[rng.randrange(20) :] + item[: rng.randrange(20)]
        a, b = word_hashes([" ".join(item), " ".join(text)])
        for i, j, n in tile(a, b, 3):
            assert item[i : i + n] == text[j : j + n] and None not in item[i : i + n]
            assert n == longest_common_run(item, text)
            item[i : i + n] = text[j : j + n] = [None] * n
        assert longest_common_run(item, text) < 3


def test_texts_of_one_repeated_word_are_tiled_quickly(spark):
    items = spark.createDataFrame([(1, "0 " * 100), (2, "0 " * 50 + "1 " * 50)], "item_id long, text string")
    df = frame(spark, ["0 " * 500_000, "0 1 " * 1000, "0 " * 99])
    begun = time.monotonic()
    found = {(r.doc_id, r.item_id): r.coverage for r in benchmark_matches(df, items).collect()}
    assert found == {(0, 1): 1.0, (2, 1): 0.99} and time.monotonic() - begun < 30


def test_recurring_lines_go_but_copies_stay(spark):
    rng = random.Random(2)
    letters = str.maketrans("0123456789", "klmnopqrst")  # a word with a digit is a variable field
    own = [[sentence(rng, 12).translate(letters) for _ in range(5)] for _ in range(12)]
    shared = "Posted 3 days ago by the team of this site"
    texts = ["\n".join([*x[:2], shared.replace("3", str(k)), *x[2:]]) for k, x in enumerate(own)]
    copied = "\n".join(sentence(rng, 9).translate(letters) for _ in range(6))
    texts += [copied] * 20 + [None, "", "ok"]
    rows = {r.doc_id: r for r in without_recurring_lines(frame(spark, texts)).collect()}
    assert [rows[k].text for k in range(12)] == ["\n".join(x) for x in own]
    assert all(rows[k].n_dropped_lines == 1 for k in range(12))
    assert [rows[k].text for k in range(12, len(texts))] == texts[12:]


def test_many_near_copies_hide_no_recurring_line(spark):
    rng = random.Random(7)
    letters = str.maketrans("0123456789", "klmnopqrst")
    own = ["\n".join(sentence(rng, 12).translate(letters) for _ in range(4)) for _ in range(8)]
    shared = "All rights reserved by the owner of this site"
    words = own[0].split(" ")
    family = [" ".join([*words[:k], "edited", *words[k + 1 :]]) for k in range(len(words))]
    texts = [f"{x}\n{shared}" for x in own + family]
    copied = sentence(rng, 60).translate(letters).split()  # one line, so that an edit may change every template
    texts += [" ".join([*copied[:k], "edited", *copied[k + 1 :]]) for k in range(60)]
    rows = {r.doc_id: r for r in without_recurring_lines(frame(spark, texts)).collect()}
    assert [rows[k].text for k in range(len(texts))] == own + family + texts[len(own + family) :]


def test_lines_that_say_different_things_stay(spark):
    rng = random.Random(12)
    letters = str.maketrans("0123456789", "klmnopqrst")
    own = [sentence(rng, 40).translate(letters) for _ in range(20)]
    same_start = "In the end the court decided that the"
    ruled = [f"{x}\n{same_start} {sentence(rng, 6).translate(letters)}" for x in own]
    notice = "The text of this page was last changed by {} and is free for all to use and share"
    signed = [f"{x}\n{notice.format(name)}" for x, name in zip(own, "ann bob cleo dan eve finn gus hal".split())]
    rows = {r.doc_id: r.text for r in without_recurring_lines(frame(spark, ruled + signed)).collect()}
    assert [rows[k] for k in range(28)] == ruled + own[:8]


def strict_spans(text):
    """Base spans by the plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = [int(c) for c in re.sub("[^0-9]", "", found)]
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            checksum = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and checksum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return sorted(
        (m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(patterns[kind], text or "") if right(kind, m[0])
    )


def test_personal_data_equals_plain_patterns(spark):
    # numbers and addresses are made up for the test
    rng = random.Random(3)
    bits = ["1", "40", "99", "255", "256", ".", "-", " ", "@", "a", "b.c", "+", "+1", "(", ")", "é", "😀", "\n", "_", "10.0.0.1", "x@y.zz"]
    bits += ["4111 1111 1111 1111", "+1 (499) 555-6503"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(50))) for _ in range(300)]
    texts += [None, "", "9" * 20_000, "a" * 5_000 + "@", "1.2.3.4 " * 700]
    rows = with_personal_data(frame(spark, texts)).collect()
    assert all([tuple(s) for s in r.base_spans] == strict_spans(r.text) for r in rows)
    long = "kim(at)mail.a.b.c.d.e.f.g.h.i.example"
    assert [r.text for r in redacted(frame(spark, [f"write to {long}. Thanks", f"mail {'k' * 90}(at){'m' * 90}.example now"])).orderBy("doc_id").collect()] == [
        "write to [email]. Thanks", "mail [email] now",
    ]
    shown = redacted(frame(spark, ["call (499) 555-6503 or x@y.zz", "order 499 555 6503", None])).orderBy("doc_id").collect()
    assert [r.text for r in shown] == ["call [phone] or [email]", "order 499 555 6503", None]


def test_quality_counts_and_outliers(spark, texts):
    rng = random.Random(4)
    plain = [sentence(rng, 80) for _ in range(60)]
    strange = " ".join(w + "***" for w in plain[0].split())
    rows = {r.doc_id: r for r in judged_texts(frame(spark, [*plain, strange, strange, *texts])).collect()}
    assert all(rows[k].kept for k in range(60)) and not rows[60].kept and not rows[61].kept
    for i, text in enumerate([*plain, strange, strange, *texts]):
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j + d for j in range(len(words) - 2) if runs[tuple(words[j : j + 3])] > 1 for d in range(3)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(covered))
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_much_alike_junk_is_rejected(spark):
    # junk made up for the test: 40 % of the texts have a run of symbols in each word
    rng = random.Random(8)
    texts = [sentence(rng, 80) for _ in range(200)]
    texts = [" ".join(w + "**" for w in t.split()) if k % 5 < 2 else t for k, t in enumerate(texts)]
    df = frame(spark, texts).withColumn("lang", F.lit("en"))
    assert {r.doc_id for r in judged_texts(df).collect() if r.kept} == {k for k in range(200) if k % 5 >= 2}


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(6)
    good = [rng.random() < 0.7 for _ in range(600)]
    texts = [sentence(rng, 60) + ("" if g else " rubbish words here") for g in good] + [None, ""]
    labelled = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:400])], "id long, good int")
    rows = {r.doc_id: r.kept for r in quality_posteriors(frame(spark, texts), labelled).collect()}
    assert len(rows) == 602
    assert sum(rows[i] == good[i] for i in range(400, 600)) >= 196


def test_site_rates_leave_the_text_itself_out(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), rng.choice("xy"), rng.random()) for _ in range(40)] + [("alone", "x", 0.9)]
    scored = spark.createDataFrame(rows, "host string, path string, p double")
    sites, strengths = site_sums(scored, ["host", "path"], 0.6)
    rate = rate_without(F.col("p"), strengths, 0.6)
    found = {(r.host, r.path, r.p): r.rate for r in scored.join(sites, ["host", "path"]).withColumn("rate", rate).collect()}
    for k, (host, path, p) in enumerate(rows):
        others = rows[:k] + rows[k + 1 :]
        expected = 0.6
        for strength, held in zip(strengths, ([r[2] for r in others if r[0] == host], [r[2] for r in others if r[:2] == (host, path)])):
            expected = (sum(held) + strength * expected) / (len(held) + strength)
        assert found[host, path, p] == pytest.approx(expected)
    assert found["alone", "x", 0.9] == pytest.approx(0.6)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENT)
    items = spark.createDataFrame([], "item_id long, text string")
    labelled = spark.createDataFrame([], "id long, good int")
    for result in (
        near_duplicates(none), shard_by_bytes(none, "text", "doc_id", 8), benchmark_matches(none, items),
        without_recurring_lines(none), with_personal_data(none), judged_texts(none), quality_posteriors(none, labelled),
    ):
        assert result.count() == 0


def test_columns_named_like_helper_columns_stay(spark):
    names = ["_key", "_tie", "_range", "_row", "_before", "_lines", "_dropped", "_kept", "_KEY2", "key", "template"]
    df = frame(spark, ["one two three", None, "one two three"]).withColumns({n: F.lit(n) for n in names})
    for result in (shard_by_bytes(df, "text", "doc_id", 2), without_recurring_lines(df)):
        rows = result.collect()
        assert len(rows) == 3 and all(r[n] == n for r in rows for n in names)


def test_shared_passages_make_no_family_of_unlike_texts(spark):
    rng = random.Random(8)
    grid = [[sentence(rng, 30) for _ in range(5)] for _ in range(5)]
    texts = [" ".join(passages) for passages in [*grid, *zip(*grid, strict=True)]]  # a row and a column share one passage
    signed = text_signatures(frame(spark, [*texts, texts[7] + " more"]), "doc_id", "text", 3)
    found = families(signed.select("id", "signature"), matches_needed(0.85)).collect()
    assert {(r.id, r.component) for r in found} == {(7, 7), (10, 7)}


def test_long_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    words = sentence(rng, 200).split()
    copies = [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(60)]
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SIGNATURES", 7)
    found = near_duplicates(frame(spark, copies), shingle_words=3, percent=85).collect()
    assert {r.component_id for r in found} == {0}
