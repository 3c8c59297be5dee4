"""Corpus operations against brute force, on small invented texts with odd rows among them."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import components, encoding, exact_dedup, huffman, mixing, near_dedup, packing, quality
from tidemark.llm.storage import in_written_order, new_table_path, stored

DOCS = "doc_id long, text string, lang string, source string, key string"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Texts of random words: near copies, exact copies, repeated rows, nulls, empty, tiny and very long texts."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 40, 200]))) for _ in range(60)]
    for text in texts[:20]:
        changed = text.split()
        for _ in range(pick.randint(1, 3)):
            changed[pick.randrange(len(changed))] = "zz"
            texts.append(" ".join(changed))
    texts += texts[:5] + [None, "", " \n\t", "one", "ONE", "x<|endoftext|>  y", " ".join(pick.choices(words, k=30_000)), "é" * 5000]
    found = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, "no id here", None, None, None), (3, "another text of id three", "en", "s0", "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_pieces_encode_like_whole_texts():
    odd = ["", " ", "  a", "a  b ", "\n\n b", "a \n b", "<|endoftext|> y<|endoftext|>", "a b　 c", "don't  'S 12,5!?", "é ́a", "a\x1cb \x1c"]
    odd += ["a b... c?! d. don't. it's, 5. x5. é! ́. b'! q.\n r.  s. t", "a " + "b" * 60 + ". c" + "." * 90 + " c. c, C. ."]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole, pieces = Tokenizer.from_file(tokenizer_path(name)), encoding.encoder(tokenizer_path(name))
        for text in odd * 2:
            assert np.frombuffer(pieces.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 0])
    free = huffman.code_lengths(counts, 18)
    assert (free * counts).sum() == 1 * 7 + 1 * 7 + 2 * 6 + 3 * 5 + 5 * 4 + 8 * 3 + 13 * 2 + 21
    limited = huffman.code_lengths(counts, 4)
    assert limited.max() == 4 and sum(2.0 ** -x for x in limited if x) == 1
    assert huffman.code_lengths(np.array([0, 9])).tolist() == [0, 1]
    with pytest.raises(ValueError):
        huffman.code_lengths(np.ones(5, int), 2)


def test_written_ids_read_back(spark, docs, rows):
    path = new_table_path(spark, "test-ids")
    huffman.write_ids(docs, tokenizer_path("byte_bpe_50k.json"), path)
    found = sorted(huffman.read_ids(spark, path).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = collections.Counter((r[0], tuple(whole.encode(r[1] or "", add_special_tokens=False).ids + [0])) for r in rows)
    assert collections.Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    ids = [r.doc_id for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_exact_copies(spark, docs, rows):
    path = new_table_path(spark, "test-index")
    exact_dedup.write_index(docs, path, bucket_rows=8)
    found = exact_dedup.find_copies(docs, path).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    largest = {max(x if x is not None else -1 for x in ids): len(ids) for ids in groups.values()}
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    assert all(largest[r.keep_id if r.keep_id is not None else -1] == r.group_size for r in found)
    sizes = spark.read.parquet(f"{path}/entries").groupBy("bucket").count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] <= 8 < sizes[1]
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.text or "" for r in left.collect()) == sorted(groups)


def near_classes(rows):
    """Class and number of links of every row, by comparing all texts."""
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    out = []
    for i, row in enumerate(rows):
        reached, edge = {i}, [i]
        while edge:
            new = set(linked[edge.pop()]) - reached
            reached |= new
            edge += new
        out.append((row[0], min((rows[j][0] for j in reached), key=lambda x: -1 if x is None else x), len(linked[i])))
    return out


def test_near_copies(docs, rows):
    found = near_dedup.near_copies(docs)
    assert collections.Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == collections.Counter(near_classes(rows))
    left = near_dedup.drop_near_copies(docs)
    expected = {c for _, c, _ in near_classes(rows)}
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == expected


def test_similar_sketches_of_a_large_bucket_are_joined_wherever_they_lie(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "STEPS", 1)
    rng = np.random.default_rng(5)
    tokens = rng.integers(0, 2**31, (600, near_dedup.TOKENS), dtype=np.uint32) * 2
    tokens[:, 12:36] = tokens[0, 12:36]  # what all sets share is too little to link them
    tokens[300:, 36:] = tokens[:300, 36:]  # each set has one partner, with another start
    sets = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(tokens)], "node long, sketch binary")
    found = near_dedup.components(near_dedup.candidate_links(sets, 0.9)).collect()
    assert sorted((r.node, r.component) for r in found) == [(i, i % 300) for i in range(600)]


def test_a_dense_bucket_with_few_others_is_not_split_again(spark, monkeypatch):
    rng = np.random.default_rng(6)
    tokens = np.repeat(rng.integers(0, 2**31, (1, near_dedup.TOKENS), dtype=np.uint32) * 2, 420, axis=0)
    tokens[np.arange(400), rng.integers(0, 64, 400)] = 2  # 400 sets much alike
    tokens[400:, 20:] = rng.integers(0, 2**31, (10, 44), dtype=np.uint32).repeat(2, axis=0) * 2  # ten pairs that share a little with them
    sets = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(tokens)], "node long, sketch binary")
    split, steps = near_dedup._split, []
    monkeypatch.setattr(near_dedup, "_split", lambda members: steps.append(1) or split(members))
    found = near_dedup.components(near_dedup.candidate_links(sets, 0.9999)).collect()
    assert sorted((r.node, r.component) for r in found) == [(i, 0 if i < 400 else i - i % 2) for i in range(420)]
    assert len(steps) == 1


def test_only_large_buckets_of_similar_sets_are_compared_with_their_first(spark):
    rng = np.random.default_rng(7)
    tokens = rng.integers(0, 2**31, (400, near_dedup.TOKENS), dtype=np.uint32) * 2
    tokens[:200, :60] = tokens[0, :60]
    tokens[200:, :24] = tokens[200, :24]  # these share a passage, which is too little to link them
    members = spark.createDataFrame([(i, i // 200, bytearray(t.tobytes()), i) for i, t in enumerate(tokens)], "node long, path long, sketch binary, component long")
    (dense,) = near_dedup._dense_buckets(members).collect()
    assert dense.path == 0
    first = dense.first.node
    assert sorted((r.a, r.b) for r in near_dedup._compare_with_first(members).collect()) == [(i, first) for i in range(200) if i != first]


@pytest.mark.parametrize(("block", "most_tables"), [(500_000, 2), (100, 40)])
def test_components_take_few_steps(spark, monkeypatch, block, most_tables):
    """Chains and a star, all in one block or in many; null ends and links from a node to itself are left out."""
    links = [(i, i + 7) for i in range(700)] + [(2000, 3000 + i) for i in range(300)] + [(5000, 5000), (None, 5001), (5002, None)]
    tables = []
    monkeypatch.setattr(components, "BLOCK_LINKS", block)
    monkeypatch.setattr(components, "stored", lambda df, name: tables.append(name) or stored(df, name))
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    expected = [(i, i % 7) for i in range(707)] + [(i, 2000) for i in [2000, *range(3000, 3300)]]
    assert sorted((r.node, r.component) for r in found) == expected
    assert len(tables) <= most_tables


def test_near_copies_in_a_large_dense_group(spark):
    """Texts made from one template by changing up to five words, so that some pairs are just similar enough and some aren't."""
    pick = random.Random(1)
    rows = []
    for i in range(500):
        words = [f"w{j}" for j in range(300)]
        for at in pick.sample(range(300), pick.choice([2, 3, 4, 4, 4, 5])):
            words[at] = f"x{pick.getrandbits(60)}"
        rows.append((i, " ".join(words)))
    expected = near_classes(rows)
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    n_links = sum(n for *_, n in expected)
    assert 0.99 * n_links <= sum(r.n_links for r in found) <= n_links < 0.9 * 500 * 499


def test_mixing_keeps_rows_and_stays_within_one_block(spark):
    sizes = {"a": 400, "b": 90, None: 60, "c": 1}
    docs = spark.createDataFrame([(i, f"t{i}", s) for s, n in sizes.items() for i in range(n)] + [(0, "t0", "a")], "doc_id long, text string, source string")
    shares = spark.createDataFrame([("a", 5), ("b", 3), (None, 2), ("c", 1)], "source string, share int")
    found = mixing.mix(docs, shares, block_docs=1).select("row.source", "position").orderBy("position").collect()
    assert [r.position for r in found] == list(range(docs.count()))
    done = collections.Counter()
    for i, row in enumerate(found[:300]):
        done[row.source] += 1
        if 11 <= i < 290:  # from the second cycle on, c has run out
            for source, share in (("a", 5), ("b", 3), (None, 2)):
                assert abs(done[source] - share - (i + 1 - 11) * share / 10) < 1 or done[source] in (90, 60)
        elif i < 11:
            assert all(abs(done[s] - (i + 1) * q / 11) < 1 for s, q in (("a", 5), ("b", 3), (None, 2), ("c", 1)))
        if done["b"] == 90 or done[None] == 60:
            break
    assert mixing.in_mixed_order(docs, shares).columns == docs.columns


def test_packing_places_every_id_once(docs, rows):
    found = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), size=64).collect()
    whole = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = collections.Counter((r[0], i) for r in rows for i in whole.encode(r[1] or "", add_special_tokens=False).ids + [1])
    assert collections.Counter((r.doc_id, int(i)) for r in found for i in np.frombuffer(r.ids, "<u4")) == expected
    windows = collections.defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids)
        windows[r.sequence_id].append(r)
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
    assert sum(sum(r.length for r in w) < 64 for w in windows.values()) <= docs.rdd.getNumPartitions()


def test_windows_follow_the_written_order(spark):
    path, first = new_table_path(spark, "test-order"), 0
    for i, n in enumerate([100, 300, 900]):  # a scan takes the largest file first
        part = spark.range(first, first + n, 1, 1).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
        part = part.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 30))  # over one window each
        part.write.parquet(f"{path}/{i}")
        first += n
    docs = spark.read.parquet(*[f"{path}/{i}" for i in range(3)])
    assert [r.doc_id for r in in_written_order(docs).collect()] == list(range(first))
    found = corpus_pipeline.pack_windows(spark, docs, "").where("start = 0").orderBy("sequence_id").select("doc_id")
    assert [r.doc_id for r in found.collect()] == list(range(first))


def test_sum_of_squares_takes_the_best_level():
    packer, pick = packing.SumOfSquaresPacker(10), random.Random(1)
    for i in range(200):
        n = pick.randint(1, 9)
        now = packer.open.copy()

        def squares(level, n=n, now=now):
            after = now.copy()
            after[level] -= level > 0
            after[level + n] += level + n < 10
            return int((after**2).sum())

        fits = [h for h in range(10 - n + 1) if h == 0 or now[h]]
        assert squares(packer.best_level(n)) == min(map(squares, fits))
        list(packer.add(packing.Piece(i, 0, bytes(4 * n), n)))


def test_selection_keeps_held_out_good_texts(spark):
    pick = random.Random(2)
    good = [" ".join(pick.choices(["the", "sea", "is", "calm", "and", "wide"], k=60)) for _ in range(200)]
    junk = [" ".join(pick.choices(["BUY", "NOW!!", "$$$", "the"], k=60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + junk)] + [(900, None, "x")], "doc_id long, text string, sampling string")
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 260, 2)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r[0] for r in quality.resample(docs.drop("sampling"), labels).select("doc_id").collect()}
    assert set(range(200)) <= kept and len(kept & set(range(200, 260))) <= 2
    exact = quality.resample(docs.drop("sampling"), labels, sample_size=50)
    assert exact.count() == 50
    values = spark.createDataFrame([(float(x),) for x in [5, 5, 1, -3, 9]], "v double")
    assert [quality.kth_largest(values, "v", k) for k in range(1, 7)] == [9, 5, 5, 1, -3, None]


def test_selection_drops_long_texts_with_one_abusive_word(spark):
    """The texts and the abusive word are made up for this test."""
    pick = random.Random(3)
    texts = [pick.choices(["the", "sea", "is", "calm", "and", "wide"], k=300) for _ in range(300)]
    for words in texts[:100]:
        words[pick.randrange(300)] = "blorfhead"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i < 100)) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in quality.resample(docs, labels).collect()} == set(range(100, 300))
    assert quality.resample(docs, labels, sample_size=299).count() == 200


def test_ngram_table_grows_with_the_corpus(spark):
    words = F.transform(F.sequence(F.col("id") * 200, F.col("id") * 200 + 199), lambda x: F.hex(x))
    docs = spark.range(3000).select(F.array_join(words, " ").alias("text"), (F.col("id") % 2 == 0).alias("good"))
    ngrams = 3000 * (200 + 199)  # all distinct
    slices = quality.table_slices(docs)
    counts = quality.ngram_counts(docs, F.col("good"), slices).collect()
    assert sum(r.raw_total for r in counts) == 2 * sum(r.target_total for r in counts) == ngrams
    assert 0.75 * ngrams < sum(np.count_nonzero(quality.bucket_counts(r.raw)) for r in counts) <= ngrams
    assert quality.table_slices(docs.limit(30)) == 1 < slices


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = new_table_path(spark, "test-empty")
    huffman.write_ids(docs, tokenizer_path("byte_bpe_50k.json"), path)
    results = [
        huffman.read_ids(spark, path),
        quality.resample(docs, labels),
        exact_dedup.drop_copies(docs),
        near_dedup.drop_near_copies(docs),
        mixing.in_mixed_order(docs, mixing.tempered_shares(docs)),
        packing.pack(docs, tokenizer_path("word_bpe_49k.json")),
    ]
    assert [r.count() for r in results] == [0] * 6
