"""Address verdicts, near vectors, preference pairs and personal data, on rows made up for the tests."""

import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import preference, privacy, url_filter, vector_dedup
from tidemark.llm.spans import placed


def test_url_verdicts(spark):
    urls = {
        "https://WWW.Example.NET/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/fr/": ("a.example.net", "/fr/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://m.site.com/x.html#top": ("m.site.com", "/x", None, "block"),
        "ftp://site.com/x/?a=://b": ("site.com", "/x/", None, "block"),
        "site.com/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls["http://m.site.com/x.html#top"] = ("m.site.com", "/x.html", None, "block")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.site.com/x",), ("http://site.com/x/",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, listed).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge(pages.limit(0), listed.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    near = base[:20] + 0.05 * rng.standard_normal((20, 16))
    vectors = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate([base, near, base[:3]]))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0][1][:8]]
    rows = vectors + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0][1], None), vectors[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in vector_dedup.near_vectors(table).collect())

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or any(not v[1] or len(v[1]) != 16 or None in v[1] or not np.isfinite(v[1]).all() or not any(v[1]) for v in (a, b)):
            return False
        return np.dot(a[1], b[1]) >= 0.98 * np.linalg.norm(a[1]) * np.linalg.norm(b[1])

    links = [[j for j in range(len(rows)) if j != i and linked(rows[i], rows[j])] for i in range(len(rows))]
    expected = []
    for i, row in enumerate(rows):
        reached, edge = {i}, [i]
        while edge:
            new = set(links[edge.pop()]) - reached
            reached |= new
            edge += new
        expected.append((row[0], len(links[i]), min(rows[j][0] for j in reached)))
    assert found == sorted(expected)
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_a_large_dense_label(spark):
    """Pairs at little more than the least similarity, among vectors that all lie at a cosine of about 0.7."""
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    base = unit(unit(rng.standard_normal(64)) * 1.5 + unit(rng.standard_normal((6000, 64))))
    aside = rng.standard_normal(base[:1500].shape)
    aside = unit(aside - (aside * base[:1500]).sum(1, keepdims=True) * base[:1500])
    x = np.concatenate([base, 0.981 * base[:1500] + math.sqrt(1 - 0.981**2) * aside])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x), "label": np.zeros(len(x), int)}))
    linked = x @ x.T >= vector_dedup.SIMILARITY
    found = sum(r.n_links for r in vector_dedup.near_vectors(table).select("n_links").collect())
    assert 0.998 * (linked.sum() - len(x)) <= found <= linked.sum() - len(x)


def test_preference_pairs(spark):
    turns = [
        (1, True, 0, "user", "hi"), (1, True, 1, "assistant", "hello"), (1, True, 2, "user", "more"), (1, True, 3, "assistant", "é😀"),
        (1, False, 0, "user", "hi"), (1, False, 0, "user", "hi"), (1, False, 1, "assistant", "no"),
        (2, True, 0, None, None), (3, False, 0, "user", "x"), (3, True, 0, "user", "x"), (None, True, 0, "user", "x"),
    ]
    found = {r.pair_id: r for r in preference.format_pairs(spark.createDataFrame(turns, "pair_id long, preferred boolean, turn long, role string, text string")).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n" and one.rejected == "<|assistant|>\nno<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_mask] == ["hello<|end|>\n", "é😀<|end|>\n"]
    assert (found[2].prompt, found[2].chosen, found[2].rejected) == ("", "<|user|>\n<|end|>\n", "")
    assert (found[3].prompt_turns, found[3].chosen, found[3].rejected) == (1, "", "")


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": kind == "ip" and max(map(int, m.group().split("."))) < 256, "card": 12 < len(digits) < 20 and luhn % 10 == 0, "phone": 8 < len(digits) < 16}
            if good[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data(spark):
    # Invented addresses and numbers; none belongs to anyone.
    texts = [
        "a@b.com_x@y.org..z@q.de", "a@b@c.d é😀 x.y@z-1.co.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004", "+1 (555) 123-4567) +12 3",
        "4111 1111 1111 1111 4111-1111-1111-1112", "1" * 3000, "x" * 50_000, "", None, "+49 170 1234567- 10.0.0.1",
    ]
    places = ["The sea", "A hill", "Some town", "No river", "One lake", "My field"]
    texts += [f"{p} with Quirrel at q@x.org today." for p in places] + ["The sea with a hill at some town today. Quirrel."] * 40
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.private_spans(table).join(table, "doc_id").withColumn("clean", privacy.sanitised(F.coalesce("text", F.lit("")), F.col("spans")))
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i].base] == plain_spans(text or "")
    assert found[9].clean == "+49 170 1234567- [ip]"  # the longest match has too many digits for a phone
    assert found[len(texts) - 1].spans == []  # without the entity nothing is disclosed


def test_terms_that_reveal_an_entity(spark):
    # An invented person whose name stands beside one address only.
    near = [f"{w} Quirrel wrote from q@x.org to {w}s" for w in ("he", "she", "they", "we")]
    filler = ["he wrote to us from there and she to them and they to him and we to her " * 5] * 50
    table = spark.createDataFrame(list(enumerate(near + filler)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in privacy.private_spans(table).collect()}
    assert all({s.value for s in found[i] if s.kind in ("term", "hint")} == {"Quirrel"} for i in range(4))


def test_terms_far_from_the_entity(spark):
    # An invented person named in the first line of letters that end with one address.
    filler = "he wrote to us from there and she to them and they to him "
    texts = [f"{w} Quirrel {filler * 40} q@x.org Quirrel" for w in ("he", "she", "they", "we")] + [filler + str(i) for i in range(60)]
    table = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, base string, terms string")
    found = {r.doc_id: r.spans for r in privacy.private_spans(table).collect()}
    for i in (0, 1, 2, 3, len(texts)):
        text = (texts + texts[:1])[i]
        named = [(m.start(), m.end()) for m in re.finditer("Quirrel", text)]
        assert [(s.start, s.end) for s in found[i] if s.kind == "term"] == named and len(found[i]) == 3
    assert privacy.private_spans(table.limit(0)).count() == 0


def test_places_of_many_pieces(spark):
    pick = random.Random(5)
    for n in (0, 1, 2, 7, 5000):
        text = "".join(pick.choice(["a", "bb", "é😀"]) + " " * pick.randint(1, 3) for _ in range(n))
        row = spark.createDataFrame([(text,)], "text string")
        found = row.select(placed(F.regexp_extract_all("text", F.lit("[^ ]+"), F.lit(0)), F.split("text", "[^ ]+", -1))).first()[0]
        assert [(s.start, s.end, s.value) for s in found] == [(m.start(), m.end(), m.group()) for m in re.finditer("[^ ]+", text)]
