"""Passages of benchmarks, hard negatives and the audit of sources, against plain Python on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, divergence
from tidemark.llm.hard_negatives import hard_negatives, hilbert_keys

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, lang string, source string"


def _words(text, pattern):
    return [w.translate(LOWER) for w in re.findall(pattern, text or "")]


def _texts(seed, n):
    rng = random.Random(seed)
    words = ["Ab", "ab", "é", "É", "中文字", "x1", "longwordhere", "longwordthere", "Zz", "q"]
    return [rng.choice([None, "", "...", " ".join(rng.choice(words) for _ in range(rng.choice([1, 4, 30, 400])))]) for _ in range(n)]


def _brute_passages(docs, items, window):
    windows, out = defaultdict(set), {}
    pattern = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
    for item, text in items:
        words = _words(text, pattern)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[i : i + window])].add(item)
    for doc, text in docs:
        words, hit, found = _words(text, pattern), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= items_here
        out[doc] = (len(words), hit, sorted(str(i) for i in found if i is not None))
    return out


def test_benchmark_passages_match_a_plain_search(spark):
    docs = list(enumerate(_texts(1, 60)))
    docs += [(i + 60, text) for i, text in docs]  # every text twice
    items = [(1, "ab é x1 Q"), (1, "zz zz"), (10, "LONGWORDHERE ab"), (2, None), (3, "no such words"), (None, "中文字 中文字"), (4, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("spans", F.lit(1)).withColumn("item", F.lit("x"))
    found = decontaminate.contaminated_spans(frame, spark.createDataFrame(items, "item_id long, text string"), window=3).collect()
    got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) for r in found}
    assert len(found) == len(docs) and got == _brute_passages(docs, items, 3)
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_passages_are_cut_out_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, "Keep this. Secret test words here! And this.", 7), (2, None, 8), (3, "nothing", 9)], "doc_id long, text string, spans int")
    items = spark.createDataFrame([(1, "secret test words here")], "item_id long, text string")
    clean = decontaminate.without_passages(docs, decontaminate.contaminated_spans(docs, items))
    assert sorted(clean.collect()) == [(1, "Keep this. ! And this.", 7), (2, None, 8), (3, "nothing", 9)]
    none = decontaminate.contaminated_spans(docs.limit(0), items)
    assert none.count() == 0 and decontaminate.contaminated_spans(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def _brute_negatives(rows, anchors):
    fine = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    whole = {r[0]: [int(np.floor(256 * x)) for x in r[2]] for r in fine}
    label, out = {r[0]: r[1] for r in fine}, set()
    for a in anchors & whole.keys():
        score = {b: sum(x * y for x, y in zip(whole[a], whole[b])) for b in whole}
        order = sorted(whole, key=lambda b: (-score[b], b))
        for p in [b for b in order if label[b] == label[a] and b != a][:5]:
            wanted = [b for b in order if label[b] != label[a] and 30 * score[p] <= 100 * score[b] <= 90 * score[p]][:10]
            out |= {(a, p, i + 1, b, score[p], score[b]) for i, b in enumerate(wanted)}
    return out


def test_hard_negatives_match_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), rng.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(i + 300, rows[i][1], rows[i][2]) for i in range(100)]  # ties
    rows += [(900, None, [1.0] * 4), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan")] * 4), (904, 1, [float("inf")]), (905, 2, [1.0]), (906, 1, []), (907, 0, [3e7] * 4)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("place", F.lit(1))
    anchors = {i for i in range(1000) if i % 20 == 0}
    got = hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == _brute_negatives(rows, anchors) and len(got) == len(set(got)) > 100
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_points_next_to_each_other_on_the_curve_are_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = [key.tobytes() for key in hilbert_keys(points, 3)]
    along = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert len(set(keys)) == len(points) and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def _brute_divergence(rows, least, top):
    documents, groups, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = _words(text, "[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
        documents[lang or ""].update(set(words))
        groups[lang or "", source or ""].update(words)
    for lang in documents:
        kept = [w for w, n in documents[lang].items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own = {s: shares(c) for (of, s), c in groups.items() if of == lang}
        overall = shares(sum((c for (of, _), c in groups.items() if of == lang), Counter()))
        for s, p in own.items():
            pairs = [(sum(abs(p[w] - q[w]) for w in kept), o) for o, q in own.items() if o != s]
            terms = [(p[w] - overall[w], w) for w in kept if groups[lang, s][w] and p[w] > overall[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:top])):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_source_audit_matches_plain_counts(spark):
    rng = random.Random(2)
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, ""])) for i, text in enumerate(_texts(3, 300))]
    rows += [(1000, None, "only", "empty"), (1001, "rare", "only", "other"), (1002, "long" * 500, "en", "a")] + [(2000 + i, "deep" * 60, "en", "b") for i in range(9)]
    frame = spark.createDataFrame(rows, DOCS).withColumn("term", F.lit(1)).withColumn("n", F.lit(1))
    got = divergence.audit(frame, least=8, top=3).collect()
    assert {tuple(r) for r in got} == _brute_divergence(rows, 8, 3) and len(got) == len(set(got))
    assert divergence.audit(frame.limit(0)).count() == 0
