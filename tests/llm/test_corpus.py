"""Corpus operators on small made-up rows, odd ones included, against brute-force versions."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import pii, queries, repeats
from tidewater.llm.components import components
from tidewater.llm.exact_dedup import RadixTrie, find_copies
from tidewater.llm.line_dedup import drop_repeated_lines, repeated_lines
from tidewater.llm.neighbours import nearest_neighbours
from tidewater.llm.ngram_join import join_similar
from tidewater.llm.pieces import MARK, PieceCodec, encode_texts
from tidewater.llm.repeats import LENGTH, anchors, drop_repeats
from tidewater.llm.signature_tree import SignatureTree, similar_pairs
from tidewater.llm.staging import stored, stored_by_key
from tidewater.llm.toxicity import fit_toxicity

PASSAGE = " ".join(f"word{n}" for n in range(40))
LONG = " ".join(f"item{n % 977}x{n}" for n in range(20_000))
# Invented texts: copies, near copies, blank and missing ones, one very long.
TEXTS = {
    1: PASSAGE, 2: PASSAGE, 3: PASSAGE + " end", 4: "", 5: None, 6: " \n ", 7: "Two words", 8: "two words",
    9: LONG, 10: LONG + " more", 11: f"Start here.\n{PASSAGE}\nAnother line of text that is unique", 12: "é" * 80, 13: "é" * 81,
}
SCHEMA = "doc_id long, text string, source string, component_id string, spans int, length int"


@pytest.fixture
def documents(spark):
    rows = [(number, text, "a" if number % 3 else None, "x", 1, 2) for number, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_trie_keeps_every_text_with_its_own_terminal():
    trie, texts = RadixTrie(), [b"", b"a", b"ab", b"abc", b"abd", b"b" * 99, b"b" * 98, b"ab"]
    for number, text in enumerate(texts):
        trie.insert(text)[0].append(number)
    assert {text: own for text, own in trie.take()}[b"ab"] == [2, 7]
    assert not list(trie.take())


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("trie_bytes", [1, 10**8])
def test_copies_agree_with_grouping(documents, keep, best, trie_bytes):
    found = by_id(find_copies(documents, keep=keep, trie_bytes=trie_bytes))
    for number, text in TEXTS.items():
        group = [other for other, own in TEXTS.items() if (own or "") == (text or "")]
        row = found[number]
        assert (row.keep_id, row.group_size, row.kept) == (best(group), len(group), number == best(group))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_components_agree_with_union_find(spark):
    random = np.random.default_rng(4)
    links = [tuple(map(int, pair)) for pair in random.integers(0, 40, (30, 2))] + [(3, 3), (None, 1)]
    parent = list(range(40))
    for a, b in links:
        if a is not None:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if root == high else root for root in parent]
    found = by_id(components(spark.createDataFrame(links, "a long, b long")), "node")
    assert all((found[n].component if n in found else n) == parent[n] for n in range(40))


def test_signature_trees_lose_no_similar_pair():
    random = np.random.default_rng(1)
    base = random.integers(0, 500, 60)
    sets = [set(np.where(random.random(60) < 0.1, random.integers(0, 500, 60), base).tolist()) for _ in range(90)]
    grid = np.zeros((90, 256), dtype=np.uint8)
    for row, own in enumerate(sets):
        grid[row, [x % 256 for x in own]] = 1
    tree = SignatureTree(np.array(list(map(len, sets))), np.packbits(grid, axis=1).view(np.uint64))
    found = {frozenset(pair) for i, j in similar_pairs(tree, tree, 80) for pair in zip(i.tolist(), j.tolist(), strict=True)}
    similar = {frozenset((i, j)) for i in range(90) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert similar and similar <= found


@pytest.mark.parametrize("tree_members", [2, 4096])
def test_similar_documents_agree_with_all_pairs(documents, tree_members):
    # Document 11 shares 36 of 45 shingles with document 1, just enough.
    found = by_id(join_similar(documents, tree_members=tree_members))
    assert {number: row.component_id for number, row in found.items()} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, 11: 1, 12: 12, 13: 13,
    }
    assert [found[n].n_shingles for n in (1, 4, 5, 6, 7, 12)] == [36, 0, 0, 0, 1, 1]


def test_lines_stay_once(documents):
    found = by_id(drop_repeated_lines(documents))
    assert found[1].text == PASSAGE and found[2].text == "" and found[3].text == ""
    assert found[11].text == "Start here.\nAnother line of text that is unique"
    assert (found[4].text, found[5].text, found[6].text, found[9].text) == ("", None, " \n ", LONG)
    assert found[1].component_id == "x" and found[11].n_dropped == 1


@pytest.mark.parametrize("block_lines", [2, 4096])
def test_similar_lines_meet_beside_an_unlike_leader(spark, block_lines):
    # Made-up lines: each pair is 87 % alike, and at most 75 % with every other line.
    random = np.random.default_rng(5)
    letters = list("abcdefghijklmnopqrstuvwxyz ")
    common = "".join(random.choice(letters, 300))
    rows = []
    for pair in range(60):
        own = common + "".join(random.choice(letters, 50))
        rows += [(2 * pair, own), (2 * pair + 1, own + "".join(random.choice(letters, 50)))]
    sets = [{text[at : at + 9] for at in range(len(text) - 8)} for _, text in rows]
    alike = {
        (i, j) for i in range(120) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    }
    assert alike == {(n + 1, n) for n in range(0, 120, 2)}
    gone = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), block_lines=block_lines)
    assert sorted(row.doc_id for row in gone.collect()) == list(range(1, 120, 2))


def test_repeats_agree_with_brute_force(documents):
    found, first = by_id(drop_repeats(documents)), {}
    for number, text in TEXTS.items():
        content = (text or "").encode()
        gone = np.zeros(len(content), dtype=bool)
        for at in range(len(content) - LENGTH + 1):
            if first.setdefault(content[at : at + LENGTH], number) < number:
                gone[at : at + LENGTH] = True
        kept = bytes(np.frombuffer(content, dtype=np.uint8)[~gone])
        assert (found[number].n_removed, bytes(found[number].kept)) == (gone.sum(), kept)


def test_whole_copies_are_not_compared(documents, monkeypatch):
    compared = []

    def watch(frame, label):
        result = stored(frame, label)
        if label == "slices":
            compared.extend(number for row in result.collect() for number in row.doc_ids)
        return result

    monkeypatch.setattr(repeats, "stored", watch)
    found = by_id(drop_repeats(documents))
    assert sorted(compared) == [number for number in sorted(TEXTS) if number != 2]
    assert (found[2].n_bytes, found[2].n_removed, found[2].n_spans) == (len(PASSAGE), len(PASSAGE), 1)


def test_stored_by_key_is_joined_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = stored_by_key(spark.range(50).selectExpr("id", "repeat('x', int(id)) text"), "id", "texts")
        joined = texts.join(spark.range(0, 100, 2).hint("shuffle_hash"), "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        assert sorted((row.id, len(row.text)) for row in joined.collect()) == [(n, n) for n in range(0, 50, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_codes_of_several_documents_are_found():
    rows = [(1, 0, [3, 5, 5, 9]), (2, 0, [3, 4]), (3, 0, [7])]
    group = pd.DataFrame([(a, b, np.array(codes, dtype=np.uint32).tobytes()) for a, b, codes in rows], columns=["slice", "bucket", "codes"])
    found = {row.slice: np.frombuffer(row.codes, dtype=np.uint32).tolist() for row in repeats._shared(group).itertuples()}
    assert found == {1: [3, 5], 2: [3]}


def test_anchors_do_not_depend_on_stretches_of_long_data():
    sizes = np.array([0, 3, 50, 4000, 49, 700])
    data = np.random.default_rng(1).integers(97, 100, sizes.sum()).astype(np.uint8)

    def of_each_string(found):
        return [(int(h), at, int(d)) for h, first, last, d in zip(*found, strict=True) for at in range(first, last + 1)]

    whole = of_each_string(anchors(data, sizes))
    assert len(whole) == 1 + 3951 + 651
    assert of_each_string(anchors(data, sizes, stretch=90)) == whole


def test_pieces_equal_the_library_and_decode_back(documents):
    import sentencepiece

    path = queries.piece_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = PieceCodec(file.read())
    texts = [*TEXTS.values(), "a  b\n\n c\t", " lead", "日本 😀", "internationalisation 12345"]
    assert codec.encode(texts) == [library.encode(text or "") for text in texts]
    rows = by_id(encode_texts(documents, path))
    assert all(row.round_trip for row in rows.values()) and rows[5].pieces == []
    assert codec.decode(codec.encode([MARK])[0]) != MARK


def test_toxic_words_are_learned_and_located(spark, data_root):
    # Insults are invented stand-ins for a labelled corpus.
    texts = []
    for number in range(300):
        words = [f"w{(number * k) % 97}" for k in range(1, 30)]
        if number % 4 == 0:
            words[number % 29] = "gruntlehead"
        texts.append(f"Tale {number} of {' '.join(words)}.")
    model = fit_toxicity(texts[:200], np.array([n % 4 == 0 for n in range(200)], dtype=int))
    scores, spans = model.score([*texts[200:], "", None])
    assert ((scores[:100] >= 0.5) == [n % 4 == 0 for n in range(200, 300)]).mean() > 0.95
    assert all(texts[200][span["start"] : span["end"]] == "gruntlehead" for span in spans[0]) and spans[0]
    scored = queries.toxicity_scores(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")))
    assert right.first()[0] > 0.9


def test_patterns_agree_with_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random = np.random.default_rng(7)
    for _ in range(3000):
        text = "".join(random.choice(list("ab@@..- 1é"), 30))
        assert [span for span in pii.pattern_spans(text) if span[0] == 0] == [(0, *m.span()) for m in email.finditer(text)]


def test_numbers_written_in_another_way_are_found():
    # Made-up numbers of the reserved 555 range and a well-known test card.
    text = "Call +1 (459) 555-9246 or 459 555 9246. Card 4111 1111 1111 1111, again 4111.1111.1111.1111."
    known = [pii.pattern_spans(text)]
    spans = pii.SkipChain([text] * 3).extend([text], known)[0]
    assert set(known[0]) <= set(spans)
    assert {text[a:b] for kind, a, b in spans if kind == 3} == {"+1 (459) 555-9246", "459 555 9246"}


def test_neighbours_agree_with_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 8)).round(3)
    vectors[50:60] = vectors[0]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        scores = (unit[query] @ unit.T).round(12)
        scores[query] = -2
        best = np.lexsort((np.arange(400), -scores))[:5].tolist()
        hits += len(set(best) & {row.vec_id for row in found if row.query_id == query})
    assert hits >= 0.9 * 40 and len(found) == 40


def test_stored_mix_keeps_its_order(spark):
    # Square roots of 2304 and 256 give shares of three quarters and one quarter.
    rows = [(n, f"text {n}", "few" if n < 256 else "many") for n in range(2560)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    result = corpus_pipeline.encode(spark, stored(mixed.repartition(5), "mixed"), "")
    order = [row.source for row in result.orderBy("mix_position").select("source").collect()]
    assert len(order) == 2560 and result.select("mix_position").distinct().count() == 2560
    for end in range(64, 900, 64):
        assert abs(order[:end].count("few") - end / 4) <= 64


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[: len(documents.columns)] == documents.columns
    assert 0.7 * documents.count() < result.count() < documents.count()
    assert result.select("mix_position").distinct().count() == result.count()
