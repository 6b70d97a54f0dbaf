"""Corpus jobs against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dispensary.llm import decontamination, encoding, language_model, languages, packing, quality, repeated_lines
from dispensary.llm import similar_texts, similar_vectors, token_files, url_lists
from dispensary.llm.components import connected_components
from dispensary.session import new_run_id, shared_dir
from tests.conftest import spark

__all__ = ["spark"]

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def _texts(seed: int, n: int, lines: bool = False) -> list[str]:
    """Random prose, with near copies and a passage that many texts share."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeghinorstu") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(25)) + "."
    out = []
    for k in range(n):
        if out and k % 3 == 0:
            own = out[-1].split(" ")
            own[rng.randrange(len(own))] = rng.choice(words)
            out.append(" ".join(own))
        else:
            own = [rng.choice(words).capitalize() + ("." if rng.random() < 0.1 else "") for _ in range(rng.randint(3, 90))]
            out.append(" ".join([*own, passage] if k % 4 == 1 else own))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*_texts(1, 60), None, "", " \n\t ", "One two", "one TWO", "word " * 30_000, "é ß 漢字 <|endoftext|> it's  2 3.\n\n x"]
    rows = [(k, t, "en", "s", len(t or ""), "other") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0], None, None, None, None)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def rows(docs):
    return [tuple(r)[:2] for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _definition(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return encoding.definition(name)


def test_similar_texts_equal_all_pairs(docs, rows, nothing):
    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, grams(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        for (a, x), (b, y) in itertools.combinations(sets, 2):
            if None not in (a, b) and x and y and 100 * len(x & y) >= 80 * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
    found = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs).collect() if r.doc_id is not None)
    assert found == sorted((str(i), len(s), group[i]) for i, s in sets if i is not None)
    assert len({c for _, _, c in found}) < len(found) - 10
    assert similar_texts.similar_texts(nothing).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(rows, name):
    definition = _definition(name)
    plain = Tokenizer.from_str(definition)
    texts = [t for _, t in rows] + ["A\tb c", " a", "a ", "it's 'S x''s", "ÀB.c,d", "a  b", "<|ENDOFTEXT|> A"]
    for kept in (0, encoding.KEPT_WORDS):
        encoder = encoding.Encoder(definition, kept)
        for text, ids in zip(texts * 2, list(encoder.encode(texts * 2))):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
        assert all(len(word) <= encoding.KEPT_LENGTH for word in encoder._known) and bool(encoder._known) == (kept > 0)


def test_token_files_round_trip(spark, docs, rows, nothing):
    definition = _definition("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    path = f"{shared_dir(spark)}/corpus/test-{new_run_id()}"
    token_files.write_tokens(docs, path, definition, end=2)
    start = 0
    for r in token_files.read_tokens(spark, path).orderBy("start").collect():
        assert r.start == start and r.tokens in [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows if i == r.doc_id]
        start += r.n_tokens
    empty = f"{shared_dir(spark)}/corpus/test-{new_run_id()}"
    token_files.write_tokens(nothing, empty, definition, end=2)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_packing_keeps_every_token(docs, rows, nothing):
    definition = _definition("byte_bpe_50k.json")
    packed = packing.pack_texts(docs, definition, end=2, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert packed["tokens"].map(len).eq(packed["length"] * 4).all()
    filled = packed.groupby("sequence_id")["length"]
    assert filled.sum().max() <= 64 and (filled.cumsum() - packed["length"]).eq(packed["offset"]).all()
    plain = Tokenizer.from_str(definition)
    assert packed["length"].sum() == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert len(filled) <= 1.05 * packed["length"].sum() / 64 + 1
    assert packing.pack_texts(nothing, definition, end=2).count() == 0


def test_packing_never_shuffles_tokens(spark, docs, capsys):
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packing.pack_texts(docs, _definition("byte_bpe_50k.json"), end=2, capacity=64).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
    inputs = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert inputs and not any("tokens#" in columns for columns in inputs)


def test_found_passages_equal_plain_search(spark, docs, rows, nothing):
    texts = [t for _, t in rows if t and len(t) > 300]
    items = [(1, texts[0][20:200]), (2, texts[4][:150].upper()), (10, "漢字"), (3, ""), (4, None), (None, texts[7][:120])]
    items_df = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    want = []
    for i, t in rows:
        own, hit, ids = words(t), set(), set()
        for item, text in items:
            w = words(text)
            k = min(10, len(w))
            windows = {tuple(w[a : a + k]) for a in range(len(w) - k + 1)} if k else set()
            for a in range(len(own)):
                if tuple(own[a : a + k]) in windows:
                    hit.update(range(a, a + k))
                    ids |= {str(item)} - {"None"}
        want.append((str(i), len(own), len(hit), sorted(ids)))
    found = decontamination.find_passages(docs, items_df, carry=["lang"])
    got = [(str(r.doc_id), r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r.item_ids) for r in found.collect()]
    assert sorted(got) == sorted(want) and sum(w[2] > 0 for w in want) >= 3
    again = decontamination.find_passages(decontamination.remove_passages(found), items_df)
    assert again.filter("size(spans) > 0").count() <= 1
    assert decontamination.find_passages(nothing, items_df).count() == 0
    assert decontamination.find_passages(docs, items_df.limit(0)).filter("size(spans) > 0").count() == 0


def test_passages_are_searched_and_cut_by_one_python_step_at_a_time(spark, monkeypatch, capsys):
    passages = [" ".join(f"{w}{k}" for w in "abcdefghijkl") for k in range(6)]
    docs = spark.createDataFrame([(k, f"start {p} end") for k, p in enumerate(passages)] + [(9, "clean text")], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 60)
    found = decontamination.find_passages(docs, items)
    for table in (found, decontamination.remove_passages(found)):
        capsys.readouterr()
        table.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1
    left = {r.doc_id: r.text for r in decontamination.remove_passages(found).collect()}
    assert left == {**dict.fromkeys(range(6), "start  end"), 9: "clean text"}


def test_repeated_passages_stay_once(spark, nothing):
    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(8)) + ".\n"
    passage = "".join(line() for _ in range(12))
    texts = ["".join(line() for _ in range(k + 2)) + passage + "".join(line() for _ in range(6)) for k in range(6)]
    docs = spark.createDataFrame([*enumerate(texts), (6, None), (7, ""), (0, texts[0])], "doc_id long, text string")
    left = {r.row.doc_id: r.row.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert left[0] == texts[0] and left[6] is None and left[7] == ""
    for k in range(1, 6):
        kept = left[k].splitlines()
        assert not any(x in kept for x in passage.splitlines())
        assert [x for x in texts[k].splitlines() if x not in passage] == [x for x in kept if x not in passage]
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_all_lines_of_repeated_passages_go(spark):
    rng = random.Random(8)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)) + rng.choice([". ", ".\n"])
    passages = [[line(rng.choice([1, 2, 11])) for _ in range(n)] for n in (1, 2, 3, 5, 6, 7, 9) for _ in range(3)]
    texts = [[x for _ in range(6) for x in [line(9), *rng.choice(passages)[rng.randint(0, 2) :], *[line(1)] * rng.randint(0, 1)]] for _ in range(40)]
    texts.append(["a. "] * 100)
    first, want = {}, {}
    for k, own in enumerate(texts):
        cut = set()
        for lo in range(len(own)):
            hi = lo + repeated_lines.CHUNK
            run = tuple(own[lo:hi])
            if len(run) == repeated_lines.CHUNK and len("".join(run)) >= repeated_lines.LEAST_CHARS:
                doc, end = first.setdefault(run, (k, hi))
                cut |= set(range(max(lo, end) if doc == k else lo, hi))
        want[k] = ("".join(x for i, x in enumerate(own) if i not in cut), len(cut))
    docs = spark.createDataFrame([(k, "".join(own)) for k, own in enumerate(texts)], "doc_id long, text string")
    found = repeated_lines.remove_repeated_lines(docs).collect()
    assert {r.row.doc_id: (r.row.text, sum(x.hi - x.lo for x in r.removed)) for r in found} == want


def test_few_rows_pass_a_map_of_other_hashes(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SLOTS", 64)
    rows = spark.range(2000).select("id", F.xxhash64("id").alias("key"))
    passed = {r.id for r in repeated_lines._touched(rows, rows.filter("id < 200"), "key").collect()}
    assert set(range(200)) <= passed and len(passed) < 400
    assert {r.id for r in repeated_lines._touched(rows, rows.filter("id < 200"), "key", among=False).collect()} == set(range(2000)) - passed


def test_lines_of_one_hash_with_other_bytes_are_found(spark, monkeypatch):
    # Made-up stand-in for a hash collision: lines count as equal when their lengths are.
    monkeypatch.setattr(repeated_lines.F, "xxhash64", lambda line: F.length(line).cast("long"))
    rows = spark.createDataFrame([(1, "one.\nthree.\nfifteen.\n"), (2, "two.\nthree.\nfifteen.\n")], "key long, text string").select("key", F.struct("text").alias("row"))
    firsts = spark.createDataFrame([(5, 7, 9)], "line0 long, line1 long, line2 long")
    assert repeated_lines._unequal(rows, rows, firsts) == [5]


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    points = np.concatenate((base, base[:20] + rng.normal(scale=0.1, size=(20, 16)), base[:5]))
    rows = [(k, p.tolist(), int(k % 2 if k < 40 else (k - 40) % 2)) for k, p in enumerate(points)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [None] * 16, 1), (105, [1.0, 2.0], 0), (None, rows[0][1], 0)]
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    assert [found[k].n_links for k in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in range(100, 106))


def test_languages_of_held_out_texts(spark, nothing):
    rng = random.Random(2)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["eau", "oux", "le", "que"]}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 3))) for _ in range(60))
    labelled = spark.createDataFrame([(make(lang), lang) for lang in parts for _ in range(20)], "text string, lang string")
    parser = languages.learn_languages(labelled)
    held = spark.createDataFrame([(make(lang), lang) for lang in parts for _ in range(20)] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    assert all(r.carried.lang == r.lang_pred and 0 <= r.score <= 1 for r in languages.identify_languages(held, parser, ["lang"]).collect())
    assert {r.lang_pred for r in languages.identify_languages(held, languages.learn_languages(nothing), ["lang"]).collect()} == {"und"}


def test_an_automaton_knows_exactly_the_strings_of_its_text():
    rng = random.Random(9)
    for width in (3, 300):
        text = [rng.randrange(1, width) for _ in range(60)]
        base, owner, target, first = languages.suffix_automaton(text, width)
        inside = {tuple(text[a:b]) for a in range(60) for b in range(a, min(61, a + 6))}
        for _ in range(3000):
            at = rng.randrange(55)
            string, state, known = [*text[at : at + rng.randint(0, 4)], rng.randrange(width)], 0, True
            for symbol in string:
                known = known and owner[base[state] + symbol] == state
                state = target[base[state] + symbol] if known else 0
            assert known == (tuple(string) in inside)


def test_scripts_are_never_confused(spark):
    rng = random.Random(3)
    # Made-up languages: many of them, each with 90 letters that no other has, and one of 2,000 letters.
    alphabets = {f"l{k}": [chr(0x4E00 + 90 * k + i) for i in range(90)] for k in range(30)} | {"wide": [chr(0xAC00 + i) for i in range(2_000)]}
    make = lambda lang, n: " ".join("".join(rng.choices(alphabets[lang], k=3)) for _ in range(n))
    parser = languages.learn_languages(spark.createDataFrame([(make(lang, 300), lang) for lang in alphabets for _ in range(5)], "text string, lang string"))
    texts, wanted = zip(*((make(lang, n), lang) for lang in alphabets for n in (4, 60)))
    counts, _ = languages.count_phrases(list(texts), parser)
    assert [parser.languages[k] for k in (counts * parser.bits).argmin(1)] == list(wanted)
    assert all(sum(part.nbytes for part in automaton) < 4 << 20 for automaton in parser.automata)


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(4)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["eau", "oux", "le", "que"]}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 3))) for _ in range(60))
    texts = [(make(lang), lang) for lang in parts for _ in range(20)]
    once = languages.learn_languages(spark.createDataFrame(texts, "text string, lang string"))
    for text, lang in texts[:3]:
        copied = languages.learn_languages(spark.createDataFrame([*texts, *[(text, lang)] * 100], "text string, lang string"))
        assert copied.bits.tolist() == once.bits.tolist() and all((a == b).all() for x, y in zip(copied.automata, once.automata) for a, b in zip(x, y))


def test_neighbours_are_counted_in_all_whole_texts(spark):
    texts = ["a b a c", "", None, "b " * 15_000 + "c a", *["a c"] * 4_000]
    tokens = [[*(t or "").split(), "."] for t in texts]
    heads = np.array([language_model.END, *(next(language_model._tokens(pa.array([w]))).hashes[0] for w in "abc")], np.uint64)
    order = np.argsort(heads)
    near = language_model._neighbours(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), heads[order], order + language_model.ENDINGS)
    want = np.zeros((4, 2, 4))
    for own in tokens:
        places = [".abc".index(w) for w in own]
        for left, right in zip([0, *places], places):
            want[right, 0, left] += 1
        for left, right in zip(places, places[1:]):
            want[left, 1, right] += 1
    assert (near[language_model.ENDINGS :][:4, :, :4] == want).all() and near.sum() == want.sum()


def test_language_model_beats_word_frequencies(docs, nothing):
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 != 1, ["doc_id"]).toPandas()
    assert len(scored) == docs.count() and np.isfinite(scored["score"]).all() and (scored["score"] < 0).all()
    assert scored["score"].sum() > scored["base_score"].sum()
    assert language_model.score_texts(nothing, F.lit(True), ["doc_id"]).count() == 0


def test_quality_of_odd_texts(docs, nothing):
    scored = quality.score_quality(docs, ["doc_id"]).collect()
    assert len(scored) == docs.count() and all(0 <= r.quality <= 1 for r in scored)
    assert quality.score_quality(nothing, ["doc_id"]).count() == 0


def test_domains_are_judged_as_of_the_fetch(spark):
    entries = spark.sql("""select 'spam' as list, domain, action, timestamp(dated) as dated from values
        ('Bad.example', 'add', '2026-01-10'), ('bad.example', 'remove', '2026-02-01'), ('a.bad.example', 'add', '2026-01-20'),
        ('x.example', 'other', '2026-01-01'), (null, 'add', '2026-01-01') as t(domain, action, dated)""")
    captures = spark.sql("""select *, 'clash' as domain from (select id, url, timestamp(at) as fetched_at from values
        (1, 'http://bad.example/x', '2026-01-09'), (2, 'HTTP://www.BAD.example:80', '2026-01-10'), (3, 'http://bad.example', '2026-02-01'),
        (4, 'http://u@a.bad.example./', '2026-03-01'), (5, 'http://notbad.example', '2026-01-15'), (6, null, '2026-01-15'), (7, 'http://bad.example', null),
        (2, 'HTTP://www.BAD.example:80', '2026-01-10') as t(id, url, at))""")
    found = sorted((r.capture.id, r.blocked, r.domain) for r in url_lists.filter_captures(captures, entries).collect())
    assert found == [(1, False, None), (2, True, "bad.example"), (2, True, "bad.example"), (3, False, None), (4, True, "a.bad.example"),
                     (5, False, None), (6, False, None), (7, False, None)]


def test_pipeline_runs_over_odd_and_empty_tables(spark, docs, nothing):
    _definition("byte_bpe_50k.json")
    for table in (docs, nothing):
        path = f"{shared_dir(spark)}/corpus/test-{new_run_id()}"
        table.write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
        packed = corpus_pipeline.run(spark, path)
        assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and (packed.count() > 0) == (table is docs)


def test_texts_in_any_script_outlive_a_quoted_passage(spark):
    passage = "one two three four five six seven eight nine ten"
    own = ["Это чистый текст", "清潔的文字", "καθαρό κείμενο", "clean text", "... !"]
    docs = spark.createDataFrame([(k, f"{t} {passage} {t}", "en", "s", 0, "") for k, t in enumerate(own)], DOCS)
    path = f"{shared_dir(spark)}/corpus/test-{new_run_id()}"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_test_passages(spark, docs, path).collect()}
    assert sorted(left) == [0, 1, 2, 3] and all(left[k].count(own[k]) == 2 and "five" not in left[k] for k in left)


def test_near_copies_go_by_text_not_by_id(spark):
    rng = random.Random(12)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    copied, clean, other = text(), text(), text()
    rows = [(1, copied), (2, copied + " end"), (2, clean), (2, clean), (3, other), (4, None), (5, ""), (None, other + " end")]
    docs = spark.createDataFrame([(k, t, "en", "s", 0, "clash") for k, t in rows], DOCS)
    left = sorted(((r.doc_id, r.text) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()), key=str)
    assert left == sorted([(1, copied), (2, clean), (None, other + " end"), (4, None), (5, "")], key=str)


@pytest.mark.parametrize("links", [
    [],
    [(4, 4), (None, 3)],
    [(k, 50) for k in range(100) if k != 50],
    [((7 * k) % 101, (7 * k + 7) % 101) for k in range(100)],
    [(k, k + 2) for k in range(40)] + [(3, 1), (1, 3), (90, 80)],
], ids=["none", "unusable", "star", "chain", "several"])
def test_components_hold_the_smallest_reachable_node(spark, links):
    nodes = {x for a, b in links if a is not None and a != b for x in (a, b)}
    least = {x: x for x in nodes}
    for _ in nodes:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(least.items())
