"""Corpus operators against brute-force versions on small rows.

All texts, pages and credentials here are made up for these tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlake.llm import (decontamination, exact_dedup, language, main_text, mixing, personal_data, queries, secrets,
                           similarity_join, token_shards, url_filter, workspace)
from chainlake.llm.automaton import compile_rules

SCHEMA = "doc_id long, text string, lang string, source string, class string, copies int"


def random_words(seed, count, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def frame(spark, texts, **columns):
    rows = [(i, t, None, None, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([tuple(columns.get(c, {}).get(i, v) for c, v in zip(SCHEMA_NAMES, row)) for i, row in enumerate(rows)], SCHEMA)


SCHEMA_NAMES = ["doc_id", "text", "lang", "source", "class", "copies"]


@pytest.fixture(scope="module")
def texts():
    base = random_words(1, 200)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(10, 190, 9)]
    far = [" ".join(base[:100] + random_words(s, 100)) for s in range(2, 16)]
    return [" ".join(base), *near, *far, "one two", "ONE\ttwo", None, "", "  ", " ".join(base).upper(), " ".join(random_words(99, 6000))]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_linked(sets):
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return root


def test_similarity_components_equal_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(similarity_join, "HEADS", 3)  # so that some posting lists are long
    sets = [shingles(t) for t in texts]
    root = smallest_linked(sets)
    found = similarity_join.similarity_components(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(s), root[i]) for i, s in enumerate(sets)]
    assert sum(r.is_first for r in found) == len(set(root))


def test_variants_of_one_text_are_not_compared_in_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = random_words(4, 150)
    variants = [list(base) for _ in range(240)]
    for i, words in enumerate(variants):
        for at in rng.sample(range(4, 146, 6), i % 6):  # four changes and more are too many for a link with the base
            words[at] = f"new{i}x{at}"
    variants = [" ".join(words) for words in variants]
    compared = []
    verified = similarity_join.SimilarityJoin.verified

    def counted(self, name, pairs):
        compared.append(pairs.count())
        return verified(self, name, pairs)

    monkeypatch.setattr(similarity_join.SimilarityJoin, "verified", counted)
    found = similarity_join.similarity_components(frame(spark, variants)).collect()
    assert [r.component_id for r in sorted(found, key=lambda r: r.doc_id)] == smallest_linked([shingles(t) for t in variants])
    assert sum(compared) < 15 * len(variants)


def test_only_compared_sets_are_moved(spark):
    texts = [" ".join(random_words(s, 50)) for s in range(20)]
    join = similarity_join.SimilarityJoin(frame(spark, texts).union(frame(spark, texts)).repartition(4))
    keys = [similarity_join.class_key(similarity_join.shingle_set(t)) for t in texts]
    join.save_sets(spark.createDataFrame([(k,) for k in keys], "class long"))
    found = join.sets_of(spark.createDataFrame([(keys[3],), (keys[8],)], "class long"), "n", "shingles").collect()
    assert {(r["class"], r.n, len(r.shingles)) for r in found} == {(keys[i], 46, 46) for i in (3, 8)} and len(found) == 2


def test_python_workers_get_few_large_documents_at_once(spark):
    setting = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    large = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 200_000).alias("text"))
    rows = large.mapInPandas(lambda batches: (batch.head(1).assign(text=str(len(batch))) for batch in batches), "text string")
    found = [int(r.text) for r in workspace.Workspace(spark, "batches").save("sizes", rows).collect()]
    assert sum(found) == 200 and max(found) * 200_000 < 2 * workspace.BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == setting


def test_workers_need_little_memory_for_many_documents():
    text = "The same few words of a text made up for this test"
    rows = pd.DataFrame({"doc_id": range(513), "row_key": range(513), "text": text})
    model = language.fit(np.stack([language.trigram_features(t) for t in (text, "Ein anderer Satz")]), ["en", "de"])
    peaks = []
    for run in (similarity_join._profile, language._predict(SimpleNamespace(value=model), ["doc_id"])):
        tracemalloc.start()
        found = pd.concat(run(iter([rows])))
        peaks.append(tracemalloc.get_traced_memory()[1] >> 20)
        tracemalloc.stop()
    assert peaks[0] < 24 and peaks[1] < 8
    assert found.doc_id.tolist() == list(range(513)) and found.score.nunique() == 1


def test_exact_duplicates(spark, texts):
    rows = frame(spark, [*texts, "a  b", "a b", " a b", "a b"], doc_id={3: None})
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows).where("text_sha256 = sha2('a b', 256)").collect()}
    n = len(texts)
    assert found == {(n, n, 3, True), (n + 1, n, 3, False), (n + 3, n, 3, False)}
    assert exact_dedup.exact_duplicates(rows).count() == n + 4


def test_duplicates_are_found_across_tasks_and_beside_missing_ids(spark):
    # The first task sees a repeat, the others don't; ids this large don't fit a float.
    rows = [(2**60 + i, text) for i, text in enumerate(["a", "a", "b", "c", "a", "b", "c", "b"])] + [(None, "c")]
    found = {"a": (2**60, 3), "b": (2**60 + 2, 3), "c": (2**60 + 3, 3)}
    parts = [spark.createDataFrame(part, "doc_id long, text string").coalesce(1) for part in (rows[:4], rows[4:6], rows[6:])]
    result = exact_dedup.exact_duplicates(parts[0].union(parts[1]).union(parts[2])).collect()
    expected = {(i, found[t][0], found[t][1], i == found[t][0]) for i, t in rows}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in result} == expected and len(result) == len(rows)


def test_hash_directory_splits_full_buckets():
    sizes = np.zeros(16, int)
    sizes[:2], sizes[8] = 60, 10
    entries = exact_dedup.directory(sizes, bucket_bytes=100)
    assert entries[0] != entries[1] and len(set(entries[8:])) == 1
    assert all(sizes[entries == b].sum() <= 100 for b in set(entries))


def test_automaton_equals_re():
    rng = random.Random(4)
    for pattern in ("a(b|cd)+e?", "[a-c]{2,3}d", "(ab?){2,}", "x*yz"):
        automaton = compile_rules([(pattern, False)], backward=False, anywhere=False)
        for _ in range(300):
            text = "".join(rng.choices("abcdexyz", k=rng.randint(0, 7)))
            state = automaton.start
            for byte in text.encode():
                state = automaton.step[state, byte]
            assert bool(automaton.accepts[state]) == bool(re.fullmatch(pattern, text)), (pattern, text)


def test_secrets(spark):
    made_up = ["é token: 'abcdef12' x", "secret=token: abcdefgh", "password = short", "AKIA" + "Q" * 16, "f" * 24 + "g", None, "",
               "k ghp_" + "Z1" * 20, "x" * 50_000 + " api_key=" + "0123456789"]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(frame(spark, made_up)).collect()}
    assert found == {0: [("assign", 2, 18)], 1: [], 2: [], 3: [("access", 0, 20)], 4: [("hex", 0, 24)], 5: [], 6: [],
                     7: [("github", 2, 46)], 8: [("assign", 50_001, 50_019)]}


def test_personal_data_and_learned_contexts(spark):
    seeds = [f"é please call me +49 30 1234{i:03d} now" for i in range(100, 112)]
    made_up = [*seeds, "please call me 0301234567 now", "mail a.b@c.example, from 10.0.0.300 or 10.0.0.30", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112", None, ""]
    found = [[(s.kind, s.value, s.start, s.learned) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, made_up)).orderBy("doc_id").collect()]
    assert found[0] == [("phone", "+49 30 1234100", 17, False)]
    assert found[12:] == [[("phone", "0301234567", 15, True)], [("email", "a.b@c.example", 5, False), ("ip", "10.0.0.30", 39, False)],
                          [("card", "4111 1111 1111 1111", 4, False)], [], []]


def test_spaced_identifiers_are_found_whole(spark):
    # All numbers are made up for this test.
    seeds = [f"please call me +49 30 1234{i:03d} now" for i in range(100, 140)]
    spaced = ["030 123 4567", "030 12 34 56", "(555) 123-4567", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "0301234567"]
    made_up = [*seeds, *(f"é please call me {v} now" for v in spaced), "please call me 030 123 4568 10.0.0.30", "please call me 030 123 4569  12345"]
    found = [[(s.kind, s.value, s.start) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, made_up)).orderBy("doc_id").collect()]
    assert found[40:] == [*([("phone", v, 17)] for v in spaced), [("phone", "030 123 4568", 15), ("ip", "10.0.0.30", 28)], [("phone", "030 123 4569", 15)]]


def test_found_identifiers_bring_in_new_contexts(spark):
    # All numbers are made up for this test.
    seeds = [f"please call me +49 30 1234{i} now" for i in range(100, 130)]
    linked = [f"{before} 030 123 450{i} now" for i in range(6) for before in ("please call me", "our office line")]
    made_up = [*seeds, *linked, "our office line 030 999 9999 now", "our lucky number 030 999 9998 now"]
    found = [[(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(frame(spark, made_up)).orderBy("doc_id").collect()]
    assert found[-2:] == [[("phone", "030 999 9999")], []]


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/a?b", "http://a.example.com/en/", "http://x.example.com/de/", "http://b.net/fr/x#y", "http://b.net", "nothing", None]
    rules = spark.createDataFrame(queries.URL_RULES, "rule_host string, rule_path string, verdict string")
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"),
                                                    ("net/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert found[0].host == "www.example.com" and found[0].path == "/en/a"


def test_tokens_round_trip(spark, texts):
    definition = queries.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    made_up = [*texts, "Élan, it's <|endoftext|> 42!"]
    found = token_shards.read_documents(token_shards.write_shards(frame(spark, made_up), definition, 2, shard_tokens=3000)).orderBy("start").collect()
    start = 0
    for row, text in zip(found, made_up, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_encoder_equals_tokenizer_on_odd_characters():
    """Parts made up to meet every rule of splitting: case, signs, digits, normal forms, white space and special tokens."""
    parts = ["a", "B", "é", "e", "\u0301", "İ", "ß", "ẞ", "Σ", "ς", "中", "²", "½", "7", "'s", "'T", "'re", "’", " ", " ", " ", "\n", "\x1c", "\x85",
             "\u00a0", "\x00", "\x7f", "\u00ad", "<|endoftext|>", "<|", "|>", "endoftext", "!", "_", "ª", "µ", "º", "ǅ", "ɏ", "ɐ", "🙂", "Й", "ŉ", "\u212a"]
    definition = queries.tokenizer_json()
    tokenizer, encoder = Tokenizer.from_str(definition), token_shards.TextEncoder(definition, words=40, pieces=40)
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(15)))
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(0).integers(0, 50, 777).astype(np.uint32)
    matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.build(ids, 6).to_bytes(), 6, len(ids))
    assert (matrix.access([0, 64, 776]) == ids[[0, 64, 776]]).all() and (matrix.decode() == ids).all()
    assert matrix.count(7, 300) == (ids[:300] == 7).sum()
    assert (matrix.occurrences(7) == np.flatnonzero(ids == 7)).all()


def test_wavelet_matrix_spans_blocks():
    for bits, stored in ((16, np.uint16), (17, np.uint32)):  # narrow ids stay narrow while planes are undone
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 3 * token_shards.BLOCK + 5).astype(stored)
        matrix = token_shards.WaveletMatrix.build(ids, bits)
        found = matrix.decode()
        assert found.dtype == stored and (found == ids).all() and (matrix.access(np.arange(0, len(ids), 997)) == ids[::997]).all()


def test_language_of_unseen_texts(spark):
    vocabulary = {"aa": "ing the tion and ly wh".split(), "bb": "keit sch und ein ach ge".split(), "cc": "eau les oui que ment aux".split()}
    rng = random.Random(2)
    made_up = [("".join(rng.choices(vocabulary[k], k=3)) + " " + " ".join(rng.choices(vocabulary[k], k=30)), k) for k in [*vocabulary] * 40]
    rows = frame(spark, [t for t, _ in made_up] + [None, "12 + 3"], lang={i: k for i, (_, k) in enumerate(made_up)})
    model = language.train(rows.where(~language.held_out()))
    found = language.identify(rows, model, ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    assert language.train(rows.where("lang IS NULL")) is None
    assert language.identify(rows, None, ["doc_id"]).where("lang_pred = 'und' AND score = 0").count() == len(made_up) + 2


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = frame(spark, [" ".join("x" * rng.randint(1, 40)) for _ in range(900)] + [None], source={i: [None, "a", "b"][i % 3] for i in range(901)})
    found = mixing.mix(rows).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                                   F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 40 and r.most <= 2 for r in found)
    assert abs(sum(r.target for r in found) - 1.5 * sum(r.size for r in found)) < 1
    assert mixing.mix(rows).exceptAll(mixing.mix(rows)).count() == 0


def test_allocation_reshares_what_is_cut_off():
    assert mixing.allocate({"b": 100, "a": 10, None: 100}, (3, 1, 2), 1.5, 2) == {"a": 20, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}


def test_benchmark_items_in_documents(spark):
    item, other = random_words(7, 40), random_words(8, 30)
    changed = item[:20] + ["changed"] + item[21:]
    near = item[:39] + ["changed"]
    docs = [random_words(9, 300) + item + random_words(10, 50), near + random_words(11, 20), random_words(12, 20) + changed, random_words(13, 400) + item[:20], other]
    benchmark = frame(spark, [" ".join(item), " ".join(other), None, ""]).withColumnRenamed("doc_id", "item_id")
    found = decontamination.contaminated_documents(frame(spark, [" ".join(d).upper() for d in docs] + [None, ""]), benchmark).collect()
    # One changed word inside an item of 36 shingles leaves 31 of 41: too few.
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(0, 0, 300), (1, 0, 0), (4, 1, 0)}


def test_main_text_leaves_out_everything_else(spark):
    page = """<html><head><title>t</title></head><body><div class="cookie-notice">We use cookies</div><nav><a href=x>Home</a></nav>
        <article><h1>A &amp; B</h1><p>First  line<br>goes <b>on</b>.</p><div class="ad">Buy now</div><p>Second.</article>
        <section id="comments"><p>Nice post of yours</p></section><footer>&copy; us</footer><script>var p = "<p>no</p>";</script></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, main_text.train(pages)).orderBy("page_id").collect()
    assert [r.text for r in found] == ["A & B\nFirst line goes on.\nSecond.", "", ""]


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    assert similarity_join.similarity_components(none).count() == exact_dedup.exact_duplicates(none).count() == 0
    assert mixing.mix(none).count() == personal_data.find_personal_data(none).count() == secrets.find_secrets(none).count() == 0
    assert token_shards.read_documents(token_shards.write_shards(none, queries.tokenizer_json(), 2)).count() == 0
    assert decontamination.contaminated_documents(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language.identify(none, language.train(none), ["doc_id"]).count() == 0


def test_secret_query_equals_re_on_the_table(spark, sf001):
    import pandas as pd

    texts = pd.read_parquet(os.path.join(sf001, "documents.parquet")).set_index("doc_id").text.fillna("")
    found = queries.secret_spans(spark, sf001).toPandas().set_index("doc_id")
    spans = {i: ",".join(f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{24,}", t)) for i, t in texts.items() if "AKIA" not in t}
    only_hex = found.index[(found.n_assign == 0) & (found.n_access == 0)]
    assert all(found.base_sha256[i] == hashlib.sha256(spans[i].encode()).hexdigest() for i in only_hex)
