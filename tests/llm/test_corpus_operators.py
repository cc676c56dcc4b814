"""Every corpus operator against a plain version of itself, and on odd, repeated and missing rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from doorgrid.llm import queries
from doorgrid.llm.byte_level import ByteLevelIds
from doorgrid.llm.components import connected_components
from doorgrid.llm.mixing import cyclic_weights, mix_sources, mixed_documents, split_blocks, targets
from doorgrid.llm.perplexity import grams, judge_quality, kneser_ney
from doorgrid.llm.pieces import PieceCoder, Vocabulary, encode_pieces
from doorgrid.llm.repeats import repeated_passages
from doorgrid.llm.secrets import hide_secrets, judge_secrets
from doorgrid.llm.shingle_join import similar_groups
from doorgrid.llm.small_world import nearest_vectors
from doorgrid.llm.spot_signatures import COMMON_WORDS, fingerprint_documents
from doorgrid.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from doorgrid.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, part string, key string, component string"


def _words(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeilnorstu"), rng.integers(2, 8))) for _ in range(n))


# Made up for these tests, the token included.
TOKEN = "4f9c1be07d2a4c3e8b6f5a1d0c9e7b3a"
LONG = _words(30_000, 1)
PASSAGE = _words(60, 2)
TEXTS = [
    None, "", " \n", "one two", "one two", "One  TWO", _words(120, 3), _words(120, 3), _words(118, 3) + " new end",
    PASSAGE + " " + _words(50, 4), _words(40, 5) + " " + PASSAGE, LONG, "é ▁ 𓀀 日本 \t x", f'the key is token = "{TOKEN}" and the rest',
    "spam !! " * 50, "aaaa " * 100,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 4 else None, "x", "x", "x", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def rows(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.collect()]


def _ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_similar_groups_match_all_pairs(documents, rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert _ordered(similar_groups(documents).collect()) == _ordered((i, len(sets[i]), group[i]) for i, _ in rows)


def test_repeated_passages_match_all_windows(documents, rows):
    texts = [(i, t.encode()) for i, t in rows]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for k in range(len(t) - 199):
            seen[t[k : k + 200]] = seen.get(t[k : k + 200], 0) + 1
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        want.append((i, int(gone.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    got = [(r["doc_id"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept_sha256"]) for r in repeated_passages(documents).collect()]
    assert _ordered(got) == _ordered(want)


def test_mix_meets_targets(documents, rows):
    found = mix_sources(documents).collect()
    assert _ordered((r["doc_id"], r["size"]) for r in found) == _ordered((i, len(WORD.findall(t))) for i, t in rows)
    taken = {}
    for r in found:
        words = sum(d["words"] for d in r["draws"])
        assert words <= 3 * r["size"]
        taken.setdefault((r["source"], r["target"]), []).append(words)
    assert all(abs(sum(words) - target) <= 1 for (_, target), words in taken.items())
    assert _ordered(found) == _ordered(mix_sources(documents.repartition(5)).collect())
    assert mixed_documents(documents).columns == documents.columns


def test_shards_grow_in_number_and_not_in_size(spark):
    documents = spark.range(300).selectExpr("id as doc_id", "'a b c d e f g h i j' as text", "'one' as source")
    draws = mix_sources(documents, shard_words=100, least_shards=4).selectExpr("explode(draws) as draw").groupBy("draw.shard").count().collect()
    assert sorted(map(tuple, draws)) == [(shard, 10) for shard in range(30)]


def test_shares_and_splitting_tree():
    assert cyclic_weights([None, "b", "a", "Z"]) == {"Z": 5, "a": 2, "b": 1, None: 5}
    assert targets({"a": 10, "b": 1000, "c": 90}, {"a": 5, "b": 1, "c": 1}) == {"a": 30.0, "c": 270.0, "b": 800.0}
    edges = split_blocks(np.array([1000, 10, 0]), 8, 3)
    assert edges[:, -1].tolist() == [1000, 10, 0] and (np.diff(edges) >= 0).all()
    assert set(np.diff(edges).sum(axis=0)) <= {126, 127}


def test_quality_model_is_a_distribution_and_rejects_noise(spark, documents, medium_dir):
    contexts = np.random.default_rng(1).integers(97, 101, (300, 4)) << np.array([32, 24, 16, 8])
    contexts = np.unique(contexts.sum(axis=1) & ~0xFF00 | 101 << 8)
    counts = np.random.default_rng(1).poisson(0.05, (len(contexts), 256))
    likely = np.exp(kneser_ney((contexts[:, None] | np.arange(256)).ravel(), counts.ravel())).reshape(-1, 256)
    assert np.allclose(likely.sum(axis=1), 1, atol=1e-4)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    judged = queries.document_quality(spark, medium_dir).toPandas().merge(labels, on="doc_id")
    good = judged[(judged.quality == 1) & (judged.toxic == 0)]
    assert good.keep.mean() > 0.98 and judged[judged.quality == 0].keep.mean() < 0.2
    odd = judge_quality(documents, spark.createDataFrame([(6,), (8,), (None,)], "doc_id long")).collect()
    assert len(odd) == documents.count() and not any(r["keep"] for r in odd if r["doc_id"] in (0, 1))


def test_quality_model_tells_all_bytes_apart(spark):
    # Made-up text in capitals, and the same with capitals that no trusted text has.
    texts = [_words(150, 100 + i).upper() for i in range(60)]
    other = [t.translate(str.maketrans("ABDEILNORSTU", "CFGHJKMPQVWX")) for t in texts[:10]]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + other)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in judge_quality(rows, spark.range(60).toDF("doc_id")).where("keep").collect()}
    assert kept <= set(range(60)) and len(kept) >= 57


def test_poor_text_goes_at_the_limits_of_trusted_text(spark, tmp_path):
    # Made-up text in capitals, and the same with one word in 20 of capitals that no trusted text has.
    texts = [_words(150, 200 + i).upper() for i in range(70)]
    spoilt = [" ".join("QZXVK" if i % 20 == 7 else w for i, w in enumerate(t.split())) for t in texts[:10]]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + spoilt)], "doc_id long, text string, lang string")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_poor_text(spark, rows, str(tmp_path)).collect()}
    assert kept <= set(range(70)) and len(kept) >= 63


def test_quality_grams_stay_within_their_text():
    data, bounds = np.frombuffer(b"abcdefgxhi", np.uint8), np.array([0, 7, 8, 8, 10])
    (first, found), = grams(data, bounds)
    assert first == 0 and [int(g).to_bytes(5, "big").lstrip(b"\0") for g in found] == [b"a", b"ab", b"abc", b"abcd", b"abcde", b"bcdef", b"cdefg", b"x", b"h", b"hi"]
    long = np.random.default_rng(1).integers(1, 256, (1 << 20) + 9).astype(np.uint8)
    parts = list(grams(long, np.array([0, len(long)])))
    assert [a for a, _ in parts] == [0, 1 << 20] and int(parts[1][1][0]).to_bytes(5, "big") == long[(1 << 20) - 4 : (1 << 20) + 1].tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return queries.piece_vocabulary()


def test_pieces_are_the_best_segmentation(documents, vocabulary):
    coder = PieceCoder(vocabulary)
    score = dict(zip(vocabulary.texts, vocabulary.scores))
    by_id = dict(zip(vocabulary.ids, vocabulary.scores))
    for text in ("▁the▁nearest▁neighbour", "▁unbelievably", "▁xylophonics,"):
        best = [0.0] + [-np.inf] * len(text)
        for a, b in itertools.combinations(range(len(text) + 1), 2):
            best[b] = max(best[b], best[a] + score.get(text[a:b], -np.inf))
        assert sum(by_id[i] for i in coder.segment(text)) == pytest.approx(best[-1])
    found = encode_pieces(documents, vocabulary).collect()
    assert len(found) == documents.count()
    assert {r["doc_id"] for r in found if not r["restored"]} == {12}  # it holds the space mark


def test_token_files_give_all_ids_back(spark, documents, rows, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    write_token_files(documents, str(tmp_path / "tokens"), vocabulary, end=2)
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_str(vocabulary)
    start = 0
    for (doc_id, text), r in zip(sorted(rows), found, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (r["doc_id"], r["start"], r["ids"]) == (doc_id, start, ids)
        start += len(ids)


def test_ids_of_remembered_chunks_are_those_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codes = ByteLevelIds(file.read())
    rng = np.random.default_rng(4)
    signs = list(" \n\t  abé'sll1.,中\U0001f600\x1c\x85\u3000\u2003\xa0")
    texts = [None, "", " ", "a ", "\u3000 \u3000a", *("".join(rng.choice(signs, rng.integers(1, 60))) for _ in range(2_000))]
    found = [ids[a:b].tolist() for _ in range(2) for _, ids, before in codes(pa.array(texts)) for a, b in zip(before, before[1:])]
    assert found == 2 * [codes.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_coder_on_extremes():
    rng = np.random.default_rng(2)
    blocks = np.stack([np.zeros(2048), np.full(2048, 65_535), rng.integers(0, 65_536, 2048), np.arange(2048) % 3]).astype(np.uint16)
    coded = encode_blocks(blocks)
    assert np.array_equal(decode_blocks(coded), blocks) and len(coded[0]) < 100
    assert zlib.crc32(decode_blocks(coded[2:3])[0].tobytes()) == zlib.crc32(blocks[2].tobytes())


def test_fingerprints(documents, rows):
    found = fingerprint_documents(documents).collect()
    ordered = [t for _, t in sorted(rows)]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(ordered, ordered[1:] + ordered[:1])]
    assert sorted(r["edited_sha256"] for r in found) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    prints = {}
    for r in found:
        prints.setdefault(dict(rows)[r["doc_id"]], set()).add(r["fingerprint"])
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert all(len(p) == 1 for p in prints.values())


def _plain_spots(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    common = {w.encode() for w in COMMON_WORDS}
    chains = [(w, *[x for x in words[i + 1 : i + 40] if x not in common][:2]) for i, w in enumerate(words)]
    chains = [c for c in chains if len(c) == 3]
    return {c for c in chains if c[0] in common} or set(chains) or ({text.lower()} if text else set())


def test_likeness_counts_all_spots(spark):
    texts = [_words(3_000, 7), _words(1_500, 7) + " " + _words(1_000, 8), _words(900, 8) + " the", "", ""]
    sets = [_plain_spots(t) for t in texts]
    assert len(sets[0]) > 64
    found = fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        i = r["doc_id"]
        own, after = sets[i], sets[(i + 1) % len(texts)]
        text, following = texts[i], texts[(i + 1) % len(texts)]
        edited = _plain_spots(text[: len(text) - len(text) // 2] + following[: len(text) // 2])
        for got, other in ((r["near_edited"], edited), (r["near_next"], after)):
            assert got == (len(own & other) / len(own | other) if own | other else 1.0)


def test_secrets(documents):
    found = judge_secrets(documents).collect()
    assert [(r["doc_id"], r["found"]) for r in found if r["is_secret"]] == [(13, TOKEN)]
    hidden = {r["doc_id"]: r["text"] for r in hide_secrets(documents).collect()}
    assert TOKEN not in hidden[13] and "[secret]" in hidden[13]
    assert all(hidden[i] == t for i, t in enumerate(TEXTS) if i != 13)


def test_values_of_secret_names_are_found_whatever_their_form(spark):
    # Passwords made up for this test.
    secrets = ["h7nter2", "p@ss!w0rd#x", "tallhorsebatterystaplegun", "ünder!7score", "two words 4 me"]
    texts = [f'log in with password = "{s}" at noon' for s in secrets] + [f"user: bob\npassword: {s}\nat h7 noon" for s in secrets[:4]]
    texts += ["The secret: nobody knows it, nobody at all.", "time: noon, place = here"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["found"]) for r in judge_secrets(table).collect() if r["is_secret"]}
    assert found == set(enumerate([*secrets, *secrets[:4]]))
    hidden = {r["doc_id"]: r["text"] for r in hide_secrets(table).collect()}
    assert [hidden[i] for i in range(len(texts))] == [t.replace(s, "[secret]") for t, s in zip(texts, [*secrets, *secrets[:4], "\0", "\0"])]


def test_stages_decide_on_rows_not_ids(spark, tmp_path):
    one, two, three = (_words(80, seed) for seed in (11, 12, 13))
    secret = f'token = "{TOKEN}"'
    schema = "doc_id long, text string, lang string, source string"

    def texts(stage, rows):
        table = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], schema)
        return _ordered((r["doc_id"], r["text"]) for r in stage(spark, table, str(tmp_path)).collect())

    copies = [(1, one), (1, one), (7, one), (None, one), (None, two), (None, two), (1, three)]
    assert texts(corpus_pipeline.drop_near_copies, copies) == _ordered([(1, one), (None, two), (1, three)])
    hidden = [(None, 'token = "[secret]"'), (2, 'so token = "[secret]"'), (2, one)]
    assert texts(corpus_pipeline.mask_secrets, [(None, secret), (2, "so " + secret), (2, one)]) == _ordered(hidden)
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert texts(corpus_pipeline.drop_poor_text, [(3, one), (4, one), (4, ""), (None, "")]) == _ordered([(3, one), (4, one)])
    mixed = texts(corpus_pipeline.mix, [(5, one), (5, two), (None, three), (None, one)])
    assert {(i, t) for i, t in mixed} <= {(i, " ".join(t.split()[:n])) for i, t in [(5, one), (5, two), (None, three), (None, one)] for n in range(81)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.net", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://NET/x?q": ("net", "/x", "net/", "block"),
        "http://b.Example.net/en/1#t": ("b.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://bexample.net/en/": ("bexample.net", "/en/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"), "http://a.net.org/": ("a.net.org", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, "http://NET/x?q"])], "page_id long, url string, host string")
    got = {(r["page_id"], *r[1:]) for r in judge_urls(pages, rules).collect()}
    assert got == {(i, *want) for i, want in enumerate([*urls.values(), urls["http://NET/x?q"]])}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[:1000] = points[0]  # a third are copies
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [])]
    table = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), 20).toPandas()
    exact = points.astype(float)
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        hits += len(set(best) & set(rows.vec_id))
        assert np.allclose(rows.score, exact[rows.vec_id] @ exact[query]) and rows["rank"].tolist() == list(range(1, 21))
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 1200


def test_empty_tables(spark, documents, vocabulary, tmp_path):
    none = documents.limit(0)
    ids = none.select("doc_id")
    for result in (similar_groups(none), repeated_passages(none), mix_sources(none), judge_quality(none, ids), encode_pieces(none, vocabulary), fingerprint_documents(none), judge_secrets(none)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).count() == 0
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
