"""License notices in texts made up for the test."""

import random
import re

from tidewater.llm.license_notices import NAMED_LICENSES, NOTICES, Template, license_notices

PERMISSION = next(t.text for t in NOTICES if t.text.startswith("Permission is hereby"))


def found(spark, texts, templates):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS row", "2 AS id")
    return {r.id: (r.n_words, sorted(r.notices)) for r in license_notices(rows, templates).collect()}


def test_phrases_are_found_at_every_place(spark):
    rng = random.Random(2)
    vocabulary = ["MIT", "License", "license", "apache", "general", "public", "the", "é"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(300))) + rng.choice(["", "\n", "."]) for _ in range(40)]
    texts += [None, "", "mit", " ., ", "mit license " * 3000, "mit license", "MIT-License", texts[0]]
    result = found(spark, texts, NAMED_LICENSES)
    for i, text in enumerate(texts):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = sorted(
            (t.label, at) for t in NAMED_LICENSES for at in range(len(words)) if words[at : at + len(t.text.split())] == t.text.split()
        )
        assert (result[i][0], sorted((n.label, n["first"]) for n in result[i][1])) == (len(words), places)


def test_notices_are_found_with_words_changed_added_and_missing(spark):
    words = PERMISSION.split()
    changed = [*words[:10], "and", "surely", *words[10:30], *words[31:50], "Programs", *words[51:]]
    noise = "the rights to use copies of the software are without limitation " * 30
    texts = [
        f"{noise}{PERMISSION} {noise}", " ".join(changed), " ".join(words[: len(words) // 2]), noise,
        " ".join(random.Random(1).sample(words, len(words))), f"{PERMISSION}\n\n{' '.join(changed)}",
    ]
    result = found(spark, texts, NOTICES)
    assert [[n.label for n in result[i][1]] for i in range(len(texts))] == [["mit"], ["mit"], [], [], [], ["mit", "mit"]]
    exact = result[0][1][0]
    first = len(noise.split())
    assert (exact["share"], exact["first"]) == (1.0, first)


def test_long_templates_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(300))
    assert [n.label for n in found(spark, [f"so {long} there"], [Template("long", long)])[0][1]] == ["long"]
    assert found(spark, [], NOTICES) == {}
