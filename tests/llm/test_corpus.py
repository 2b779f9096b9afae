"""The corpus operations on small rows, against plain versions of the same rules."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faremill.llm import fingerprints, language, mixing, packing, private, sharding, shingles, similarity, urls, vectors
from faremill.llm.batches import ROWS_SENT
from faremill.llm.components import connected_components
from faremill.llm.staging import Staging

SCHEMA = "doc_id long, text string, lang string, source string, slot string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, white space, one word, copies, near copies and a long one."""
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    return [None, "", " \t\n", "word", " ".join(base), " ".join(base), " ".join(near), " ".join(words(2, 9000)), "a b c", "A  b\tc", *(" ".join(words(n, n)) for n in range(3, 30))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 7, t, "en" if i % 2 else None, ["b", "a", None][i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7000, 7000), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b", Staging(spark)).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 if i < 100 else 100 for i in [*range(51), *range(100, 140)]}


def test_shards_follow_the_published_jumps_and_number_rows(documents, empty):
    def jump(key, shards):
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = documents.sparkSession.range(-50, 50).selectExpr("id * 123456789123456 key")
    for r in keys.select("key", sharding.jump_shards(keys["key"], 40).alias("p")).collect():
        assert (r["p"]["shard"], r["p"]["grown"]) == (jump(r["key"] % 2**64, 40), jump(r["key"] % 2**64, 41))
    rows = sharding.assign_shards(documents, 4).collect()
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert sharding.assign_shards(empty, 4).count() == 0


def test_mix_reaches_targets_within_a_document(documents, empty):
    rows = mixing.mix_sources(documents).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(documents).collect()), key=str)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    assert mixing.mix_sources(empty).count() == 0


def test_packing_keeps_every_id_and_wastes_little(documents, texts, empty):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(documents).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i * 7), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            piece = ids[r["start"] : r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert len({r["sequence_id"] for r in rows}) <= sum(r["length"] for r in rows) // 2048 + 2
    assert packing.pack_documents(empty).count() == 0


def test_language_of_held_out_texts_and_texts_without_letters(spark):
    rows = [("en", " ".join(["the", "with", "that", *words(i, 3)])) for i in range(20)] + [("fr", " ".join(["été", "où", "très", *words(i, 3)])) for i in range(20)]
    known = language.learn_prototypes(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([("that with the",), ("très où",), (None,), ("12 3!",), ("",)], "text string")
    got = [r["lang_pred"] for r in language.identify_language(asked, known).collect()]
    assert got == ["en", "fr", "und", "und", "und"]
    assert {r["lang_pred"] for r in language.identify_language(asked, {}).collect()} == {"und"}
    filtered = language.identify_language(asked, known).where("lang_pred != 'und'")
    assert filtered._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert filtered.count() == 2


def test_similar_documents_match_all_pairs(documents, texts, empty):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(documents, 85, 4).collect()}
    assert got == {i * 7: (len(s), component[i] * 7) for i, s in enumerate(sets)}
    assert similarity.similar_documents(empty).count() == 0


def test_similar_documents_with_null_and_repeated_ids(spark):
    base = [words(100 + i, 60) for i in range(20)]
    rows = [(2**60 + i, " ".join(w)) for i, w in enumerate(base)] + [(2**60 + 100 + i, " ".join([*w, "more"])) for i, w in enumerate(base)]
    odd = [(None, None), (None, " ".join(base[3])), (5, "alone here"), (5, "alone here"), (5, "")]
    found = similarity.similar_documents(spark.createDataFrame(rows + odd, "doc_id long, text string").coalesce(1)).collect()
    got = Counter((r["doc_id"], r["component_id"]) for r in found)
    expected = Counter((i, 2**60 + (i - 2**60) % 100) for i, _ in rows) + Counter({(None, None): 1, (None, 2**60 + 3): 1, (5, 5): 3})
    assert got == expected


def test_pipeline_stages_keep_rows_with_null_and_repeated_ids(spark):
    rows = [(i, " ".join(words(200 + n, 40)), "en", "a", 0) for n, i in enumerate([None, None, 7, 7, 7, 8])]
    docs = spark.createDataFrame([*rows, (None, rows[5][1], "en", "a", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    texts_of = lambda df: Counter((r["doc_id"], r["text"]) for r in df.collect())
    once = Counter((r[0], r[1]) for r in rows)
    assert texts_of(corpus_pipeline.keep_one_of_each_group(spark, docs, "")) == once
    only = docs.limit(6)
    assert texts_of(corpus_pipeline.redact_private_data(spark, only, "")) == once
    mixed = texts_of(corpus_pipeline.mix_sources(spark, only, ""))
    assert set(mixed) == set(once) and sum(mixed.values()) == 9 and max(mixed.values()) == 2


def test_redaction_and_mix_store_no_text_again(spark, monkeypatch):
    """Made-up documents, some of them equal rows: what is stored on the way holds no texts, and no row is lost."""
    text = "write to jane@example.com or call"
    docs = spark.createDataFrame([(1, text, None, "a")] * 4 + [(1, text, "a", None), (None, None, "a", "b")], "doc_id long, text string, lang string, source string")
    stored, write = [], Staging.write
    monkeypatch.setattr(Staging, "write", lambda self, df, name: stored.append(df.columns) or write(self, df, name))
    clean = corpus_pipeline.redact_private_data(spark, docs.withColumn("n_chars", F.lit(0)), "").drop("n_chars")
    hidden = "write to <email> or call"
    assert Counter(map(tuple, clean.collect())) == {(1, hidden, None, "a"): 4, (1, hidden, "a", None): 1, (None, None, "a", "b"): 1}
    mixed = Counter((r["lang"], r["source"]) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    expected = Counter()
    for r in mixing.mix_sources(docs.withColumn("_row", F.monotonically_increasing_id()), row="_row").collect():
        expected[r["source"]] += r["copies"]
    assert mixed[None, "a"] == expected["a"] > 4 and mixed["a", None] == expected[None]
    assert stored and not any("text" in columns for columns in stored)


def test_shingles_of_one_short_text_alone():
    for count in range(7):
        for n in range(1, 7):
            owner, hashes = shingles.shingle_sets([" ".join("abcdefg"[:count])], n)
            assert len(owner) == len(hashes) == (max(count - n + 1, 1) if count else 0)


def test_vector_links_match_all_pairs(spark):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    rows = [(i, [x + draw.gauss(0, 0.05) for x in centres[i % 30]], i % 2) for i in range(300)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], None), (304, rows[0][1], 0)]
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    sound = [*rows, odd[-1]]
    for i, v, label in sound:
        assert got[i] == sum(i != j and label == other and cosine(v, w) >= 0.98 for j, w, other in sound)
    assert [got[i] for i in range(300, 304)] == [0] * 4


def test_crowd_of_near_copies_is_copied_little_and_compared_in_blocks(spark):
    draw = np.random.default_rng(4)
    spread, crowd = draw.normal(size=(4000, 32)), draw.normal(size=32) + draw.normal(size=(2000, 32)) * 0.02
    x = np.concatenate([spread, crowd])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    row, leaf = vectors.Forest(x.tolist(), 50, (0.04 / 32) ** 0.5).leaves(x)
    assert np.bincount(row)[4000:].mean() < 3 * vectors.TREES
    assert np.median(np.bincount(leaf)[np.unique(leaf)]) < 100
    one_leaf = spark.range(600).selectExpr("1 label", "2 size", "id rep", "array(7L) leaves")
    groups = {}
    for r in vectors.deal_leaves(one_leaf, 100).collect():
        groups.setdefault((r["low"], r["high"]), []).append((r["rep"], r["block"]))
    assert len(groups) == 21 and max(map(len, groups.values())) < 300
    met = Counter((a, b) for (low, high), g in groups.items() for a, i in g for b, j in g if a < b and (low == high or i != j))
    assert len(met) == 600 * 599 // 2 and set(met.values()) == {1}


def test_links_of_a_large_crowd_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=16) + draw.normal(size=(5000, 16)) * 0.12
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(rows).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.98).sum(axis=1) - 1
    assert sum(expected) > 5000 and sum(got[i] for i in range(5000)) >= 0.999 * sum(expected)
    assert all(got[i] <= n for i, n in enumerate(expected))


def test_private_data_places_and_redaction(spark):
    # Invented addresses and numbers.
    text = "é mail a.b@example.com, card 4111 1111 1111 1111, not 4111 1111 1111 1112, +1 (555) 123-4567 at 10.0.0.255 or 10.0.0.256"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a" * 200_000)], "doc_id long, text string")
    got = {r["doc_id"]: [text[s["start"] : s["end"]] for s in r["sure"]] for r in private.find_private_data(rows).collect()}
    assert got == {1: ["a.b@example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 123-4567"], 2: [], 3: [], 4: []}
    clean = {r["doc_id"]: r["text"] for r in private.redact(rows).collect()}
    assert clean[1].startswith("é mail <email>, card <card>, not") and "<phone> at <ip> or 10.0.0.256" in clean[1]
    assert clean[2] is None and clean[3] == ""


def test_common_private_data_in_loose_forms_is_found(spark):
    # Invented names and numbers.
    forms = ["call 555 234 {:04d} now", "write to jane{} (at) example.com. Then", "fax: 0{:07d}12 here", "order 1234{:06d} came", "sure a{}@example.com"]
    rows = [(i, forms[i % 5].format(i)) for i in range(400)]
    clean = {r["doc_id"]: r["text"] for r in private.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = ["call <phone> now", "write to <email>. Then", "fax: <phone> here", None, "sure <email>"]
    assert clean == {i: wanted[i % 5] or text for i, text in rows}


def test_fingerprints_of_equal_texts_and_edits(documents, texts, empty):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(documents).collect()}
    assert len(got) == len(texts)
    assert got[28]["fingerprint"] == got[35]["fingerprint"] and got[28]["near_next"] == 1
    assert 0.1 < got[49]["near_edited"] < 0.9 and got[49]["near_next"] == 0
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_fingerprints_follow_plain_rules_for_any_ids(spark):
    """Made-up rows with missing and repeated ids, against sets of shingles and slices of texts."""
    some = [" ".join(words(40 + i, 60 + 9 * i)) for i in range(6)]
    rows = [(None, some[0]), (None, some[1]), (3, some[2]), (3, some[2]), (5, None), (8, some[3] + " ü"), (9, some[3])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, row int").coalesce(1)
    got = fingerprints.fingerprint_edits(table).collect()
    following = rows[1:] + rows[:1]
    want = []
    for (key, text), (_, after) in zip(rows, following):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        want.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)
    assert {r["near_next"] for r in got if r["doc_id"] == 3} == {1.0, 0.0}


def test_sketches_estimate_containment_and_merge(spark):
    """A made-up text within one ten times as long: containment is near 1, likeness near a tenth."""
    long = words(77, 6000)
    row = spark.createDataFrame([(" ".join(long[:600]), " ".join(long), " ".join(long[600:]))], "a string, b string, c string")
    a, b, c = (fingerprints.sketch(F.col(name)) for name in "abc")
    both = fingerprints.merge(a, c)
    got = row.select(fingerprints.containment(a, b), fingerprints.containment(b, a), fingerprints.likeness(a, b), fingerprints.containment(both, b)).first()
    assert got[0] == got[3] == 1.0
    assert 0.06 < got[1] < 0.15 and 0.06 < got[2] < 0.15


def test_links_to_urls_that_are_no_pages(spark):
    """Made-up pages whose targets were never fetched, with absolute and relative links."""
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://a.org/x/y?q", link("https://shop.net/es/1")), (2, "http://b.org/x", link("//shop.net/es/2")),
        (3, "https://shop.net/fr/3", link("/es/3")), (4, "https://shop.net/es2", link("es/4")), (5, "https://shop.net/fr/5", link("es/5")),
        (6, "http://c.org", link("?page=2")), (7, None, link("/es/7")), (8, "http://a.org/x/y/", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in urls.filter_urls(pages, [("block", "net", "/es/")]).collect()}
    assert {i for i, verdict in got.items() if verdict == "block"} == {1, 2, 3, 4, 8}
    assert len(got) == 8 and urls.filter_urls(pages.limit(0), [("block", "net", "/es/")]).count() == 0


def test_url_rules_and_blocked_aliases(spark):
    link = '<link rel="canonical" href="https://shop.net/es/1">'
    rows = [(1, "https://shop.net/es/1?x", ""), (2, "http://mirror.org/a", link), (3, "http://WWW.Example.com/en/x", ""), (4, "http://example.com/en/x", ""), (5, None, None), (6, "nothing", None)]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("shop.net", "net/es/", "block"), 2: ("mirror.org", None, "block"), 3: ("www.example.com", "www.example.com/en/", "allow"),
        4: ("example.com", "example.com/en/", "block"), 5: ("", None, "allow"), 6: ("", None, "allow"),
    }


def test_language_stage_fills_in_languages_and_needs_none(spark):
    """Made-up documents; the extra columns have the names that the stage works with."""
    english, french = "the house and the garden are old", "la maison et le jardin sont vieux"
    schema = "doc_id long, text string, lang string, source string, score string, lang_pred string, document string"
    rows = [(1, english, "en"), (2, french, "fr"), (3, english + " too", None), (None, french, None), (5, " 12 ", "en"), (6, None, None)]
    docs = spark.createDataFrame([(*r, "a", "x", "y", "z") for r in rows], schema)
    got = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(i, t, lang, "a", "x", "y", "z") for i, t, lang in [(1, english, "en"), (2, french, "fr"), (3, english + " too", "en"), (None, french, "fr")]}
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 0)).replace("", None, "lang")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {1, 2, 3, None}


def test_language_stage_sends_texts_in_short_batches(spark, monkeypatch):
    """Every job of the stage, on made-up documents, and no job after it."""
    docs = spark.createDataFrame([(1, "the house", "en"), (2, "la maison", None)], "doc_id long, text string, lang string")
    before, seen = spark.conf.get(ROWS_SENT), []
    for kind, name in ((type(docs), "collect"), (type(docs.write), "parquet")):
        run = getattr(kind, name)
        monkeypatch.setattr(kind, name, lambda self, *a, run=run: seen.append(int(spark.conf.get(ROWS_SENT))) or run(self, *a))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert "Python" not in kept._jdf.queryExecution().toString() and max(seen) <= 500
    assert spark.conf.get(ROWS_SENT) == before and kept.count() == 2


def test_a_group_of_near_copies_grows_no_pairs_per_list(spark):
    """One large group of made-up near copies: every link is kept, all in one component."""
    draw, base = random.Random(8), words(9, 120)
    copies = []
    for i in range(400):
        own = list(base)
        for at in draw.sample(range(120), draw.randint(1, 3)):
            own[at] = f"x{i}"
        copies.append((i, " ".join(own)))
    sets = [{tuple(t.split()[j : j + 4]) for j in range(117)} for _, t in copies]
    group = list(range(400))
    for i in range(400):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = similarity.similar_documents(spark.createDataFrame(copies, "doc_id long, text string"), 85, 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_packing_encodes_added_tokens_and_long_white_space():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), packing.byte_encoder(path)
    marked = ["a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "a" + " " * 20_000 + "<|endoftext|>"]
    spaces = ["a" + " " * 1_000_000 + "b", " " * 20_000, "\n" * 20_000 + "c", "a" + "\t " * 20_000 + "\n.", " \u3000" * 9_000 + "1" + " " * 20_000]
    for text in [*marked, *spaces, "", "plain  text\n\n x"]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_fine_outlines_tell_long_sets_apart():
    """Made-up sets, too long for the short outline to tell apart."""
    draw = np.random.default_rng(3)
    a, b = (draw.integers(0, 1 << 48, 9000, dtype="uint64") for _ in range(2))
    differ = lambda x, y: int(np.bitwise_count(similarity.fine_outline(x) ^ similarity.fine_outline(y)).sum())
    assert differ(a, b) * 185 > 18000 * 15
    assert differ(a, np.concatenate([a[5:], b[:5]])) <= 10
    assert len(similarity.fine_outline(a[:100])) == 0


def test_lists_keep_only_sets_with_others_of_near_sizes():
    """Wherever batches end; a partition's first and last sets stay, and equal sets count as one."""
    rows = pd.DataFrame({
        "key": [-1, 5, 5, 5, 5, 5, 5, 7, 7, 9],
        "size": [9, 10, 12, 30, 30, 80, 100, 10, 13, 9],
        "set": [0, 1, 2, 3, 3, 4, 5, 6, 7, 8],
    })
    for end in range(1, len(rows) + 1):
        got = pd.concat(similarity.drop_lone(iter([rows[:end], rows[end:]]), 80))
        assert [*zip(got["key"], got["set"], strict=True)] == [(-1, 0), (5, 1), (5, 2), (5, 4), (5, 5), (9, 8)]


def test_only_pairs_that_join_groups_are_kept():
    assert similarity.joining_pairs(np.array([1, 2, 3, 1, 5]), np.array([2, 3, 1, 4, 4])) == [True, True, False, True, True]


def test_threshold_counts_every_candidate_of_a_score():
    """Made-up scores; each row stands for many candidates."""
    graded = [{"score": 0.9, "right": 99_000.0, "rows": 100_000.0}, {"score": 0.5, "right": 0.0, "rows": 10_000.0}]
    assert private.lowest_sure_score(graded) == 0.9
    assert private.lowest_sure_score([graded[0], {"score": 0.5, "right": 5_000.0, "rows": 6_000.0}]) == 0.5


def test_trees_and_thresholds_use_all_candidates_with_evidence(spark, monkeypatch):
    """Made-up candidates: the last trees learn from each one, and each open one is scored once for the thresholds."""
    learned, graded = [], []

    class Recorded(private.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.agg(F.sum("rows")).first()[0])
            return super().fit(rows)

    def lowest(rows):
        graded.append(sum(r["rows"] for r in rows))
        return None

    monkeypatch.setattr(private, "GBTClassifier", Recorded)
    monkeypatch.setattr(private, "lowest_sure_score", lowest)
    rows = spark.range(60).select(
        "id", F.lit(3).alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("end"), (F.col("id") % 3 == 0).alias("covered"),
        (F.col("id") % 2).cast("double").alias("label"), private.array_to_vector(F.array((F.col("id") % 4).cast("double"))).alias("features"),
    )
    private.select_candidates(rows)
    assert max(learned) == 60 and sum(learned) == 120
    assert sum(graded) == 40
