"""The text operators against brute-force versions, on small made-up rows with odd cases.

All texts are invented for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sitescore.llm import language, lines, mixing, near_duplicates, packing, quality, repeats, tokens, topk, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, _text string"


def _words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdeéstl") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    make = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared, line = make(60), make(6) + " and a long enough line"
    out = [None, "", " \n\t", "one", "One", "one two", "a" * 3000, make(6000)]
    out += [make(draw.randint(5, 200)) for _ in range(40)]
    out += [f"{make(30)} {shared} {make(20)}" for _ in range(6)]
    out += [f"{make(12)}\n{line.upper() if i % 2 else line}  \n{make(9)}" for i in range(9)]
    base = make(150).split()
    for _ in range(25):  # near copies, some closer to each other than others
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(150)] = draw.choice(vocabulary)
        out.append(" ".join(copy))
    return [*out, out[10], out[10], out[50]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns with clashing names, null sources, and a null id."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def test_tree_encoding_equals_the_tokenizer(spec):
    tokenizer, encoder, draw = Tokenizer.from_str(spec), tokens.Encoder(spec, piece_chars=64), random.Random(1)
    parts = ["a", "b", "the", "'s", "'ll", "<|endoftext|>", "É", "é", "!", "7", "日本", " ", "\n", "\x1c", "İ", ".", ",", " "]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 400)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(np.array(ids, np.int64)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_of_spread_texts(docs, texts, spec):
    tokenizer = Tokenizer.from_str(spec)
    done = tokens.round_trip(docs, spec, spread_chars=700).collect()
    assert len(done) == len(texts)
    for r in done:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_repeated_lines(docs, texts):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\f\r"))
    where = defaultdict(set)
    for i, t in enumerate(texts):
        for x in (t or "").split("\n"):
            where[key(x)].add(i)
    done = lines.drop_repeated_lines(docs).collect()
    assert sum(r.n_dropped for r in done) > 0 and len(done) == len(texts)
    for r in done:
        before = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in before if len(key(x)) < 20 or len(where[key(x)]) < 3 or max(where[key(x)]) == r.doc_id]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(before), len(before) - len(kept))


def test_mix_meets_its_targets(docs, texts):
    done = mixing.mix(docs, keep=["doc_id"]).collect()
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(5), keep=["doc_id"]).collect()}
    assert {r.doc_id: r.copies for r in done} == again and len(done) == len(texts)
    assert all(r.size == len(_words(texts[r.doc_id])) and 0 <= r.copies <= 3 for r in done)
    sources = {(r.source_size, r.target) for r in done}
    assert sum(t for _, t in sources) == pytest.approx(sum(s for s, _ in sources))
    assert all(t <= 3 * s + 1e-6 for s, t in sources)
    assert mixing.mixed_documents(docs).count() == sum(again.values())


def test_shares_over_the_limit_are_shared_again(spark):
    sizes = {"a": 1000, "b": 10, "c": 10, "d": 500, None: 0}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, capped = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, set()
    while True:  # share, cap, share the rest
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = {s: rest * weights[s] / sum(w for x, w in weights.items() if x not in capped) for s in sizes if s not in capped}
        if not (over := {s for s, t in share.items() if t > 3 * sizes[s]}):
            break
        capped |= over
    assert got == pytest.approx({**share, **{s: 3 * sizes[s] for s in capped}})


def test_url_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://x.net": ("x.net", "", None, "allow"), "http://x.net/": ("x.net", "/", "net/", "block"), "http://notnet/": ("notnet", "/", None, "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"), "http://sussex.org/adulthood": ("sussex.org", "/adulthood", None, "allow"),
        "http://free-free.org/": ("free-free.org", "/", None, "allow"), "http://free-bets.org/": ("free-bets.org", "/", None, "block"), "http://free-bets.org/fr/": ("free-bets.org", "/fr/", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages).collect()} == cases


def test_repeated_passages(docs, texts):
    for length in (2, 35):
        seen = Counter(tuple(w[i : i + length]) for w in map(_words, texts) for i in range(len(w) - length + 1))
        for r in repeats.removed_words(docs, length).collect():
            words, lost = _words(texts[r.doc_id]), set()
            for i in range(len(words) - length + 1):
                if seen[tuple(words[i : i + length])] > 1:
                    lost.update(range(i, i + length))
            assert (r.text, r.n_words, r.n_removed) == (" ".join(w for i, w in enumerate(words) if i not in lost), len(words), len(lost))


def test_quality_counts_and_verdicts(docs, texts, spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    more = [" ".join(word() + draw.choice(marks) for _ in range(40)) for marks in (["#"], ["", "$"], ["!"], ["", "", "", "!"], ["1234567"], ["ABCDE"], ["\n"], ["x" * 20], [""])]
    more += ["\n".join([" ".join(word() for _ in range(9))] + ["one two", " "] * 4 + [word() for _ in range(n)]) for n in (0, 1, 2, 30)]
    every = [*texts, *more]
    rows = docs.select("doc_id", "text", "size").unionAll(spark.createDataFrame([(len(texts) + i, t, "x") for i, t in enumerate(more)], "doc_id long, text string, size string"))
    done, verdicts = quality.judge(rows).collect(), Counter()
    assert len(done) == len(every)
    for r in done:
        text, words = every[r.doc_id] or "", _words(every[r.doc_id])
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        full = [x for x in text.split("\n") if _words(x)]
        n, chars, symbols, again = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, again, len(covered))
        assert r.base_failed == (n < 10 or 100 * len(covered) > 20 * n)
        failed = {
            "symbols": symbols > 0.1 * n, "repeated_lines": again > 0.3 * (text.count("\n") + 1), "shouting": text.count("!") > 0.1 * n,
            "capitals": sum(c.isupper() for c in text) > 0.3 * chars, "few_letters": sum(c.isalpha() for c in text) < 0.5 * chars, "long_words": chars > 20 * n}
        assert r.kept == (not r.base_failed and not any(failed.values()))
        assert r.kept or r.rejected_by == "base" or failed[r.rejected_by]
        verdicts[r.rejected_by] += 1
    assert len(verdicts) >= 6
    good = quality.good(rows)
    assert good.columns == rows.columns and sorted(r.doc_id for r in good.collect()) == sorted(r.doc_id for r in done if r.kept)


def test_rules_stand_in_order_of_rejections_per_cost(spark):
    sample = quality.text_counts(spark.createDataFrame([("a b! c!",), ("a a a a a a a",), ("b!",)], "doc string"), "doc")
    rules = {"never": "n_words < 0", "dear": "n_repeat_words > 0", "dearer": "n_repeat_words > 0 OR n_dup_lines > 0", "marks": "regexp_count(doc, '!') > 0"}
    for _ in range(3):
        assert quality.cascade_order(sample, rules) == ["marks", "dear", "dearer", "never"]


def _components(texts):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := _words(low(t))) else set() for t in texts]
    top = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and a and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if x == old else x for x in top]
    return top, list(map(len, sets))


@pytest.mark.parametrize("many", [2, 3, 200])
def test_near_duplicates(docs, texts, monkeypatch, many):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "MANY_COPIES", many)
    top, sizes = _components(texts)
    got = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (top[i], sizes[i], top[i] == i) for i in range(len(texts))}


def test_one_row_stays_of_copies_with_odd_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, two), (2, three), (3, three), (None, two), (None, "d e f"), (None, "d e f"), (4, one), (5, "g")]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.text for r in left.collect()) == sorted([one, two, three, "d e f", "g"])


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 8)
    monkeypatch.setattr(topk, "RANGE", 40)
    draw = np.random.default_rng(2)
    vectors = {i: [float(x) for x in draw.normal(size=6).round(1)] for i in range(150)}
    odd = [(200, None), (250, [1.0, None] * 3), (300, [float("nan")] * 6), (350, [float("inf")] * 6)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, v array<double>").select("vec_id", topk.whole_steps(F.col("v")).alias("embedding"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(rows, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors.items()}
    for q in (0, 50, 100):
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 15


def test_languages_and_mixtures(spark):
    draw = random.Random(3)
    make = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, make("abcde" if i % 2 else "vwxyé"), "one" if i % 2 else "two") for i in range(60)]
    model = language.fit(spark.createDataFrame([*rows, (98, None, "one"), (99, "x", None)], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(0, make("abcde")), (1, make("vwxyé")), (2, f"{make('abcde')} {make('vwxyé')}"), (3, None), (4, "12 ½ ² ③ _!"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(test, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 3, 4, 5)] == ["one", "two", "und", "und", "und"]
    assert set(got[2].languages) == {"one", "two"} and got[2].score == pytest.approx(0.5, abs=0.1)
    # a small part of a long text counts too, and none is found where there is none
    long = " ".join(make("abcde") for _ in range(40))
    assert model.predict(long) == ("one", 1.0, ["one"])
    main, score, found = model.predict(f"{long} {make('vwxyé')}")
    assert (main, found) == ("one", ["one", "two"]) and score == pytest.approx(40 / 41, abs=0.01)


def test_packing_loses_no_token(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    encoder, found = packing.ByteEncoder(ranks), defaultdict(dict)
    for r in packing.pack(docs, ranks, row_tokens=100, pool_tokens=5000).collect():
        ids = np.frombuffer(r.input_ids, "<u2")
        assert len(ids) == 100 and (ids[r.n_tokens :] == encoder.end).all() and r.lengths[-1] == r.n_tokens
        for i, (doc, start) in enumerate(zip(r.doc_ids, r.starts)):
            found[doc][start] = ids[r.lengths[i] : r.lengths[i + 1]].tolist()
    for i, text in enumerate(texts):
        assert sum((found[i][s] for s in sorted(found[i])), []) == [*encoder.encoding.encode_ordinary(text or ""), encoder.end]


def test_best_fit_takes_the_fullest_row():
    sizes = np.random.default_rng(1).integers(1, 50, 300)
    free, expected = [], []
    for n in sorted(sizes.tolist(), reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 50) - n)
    expected = sorted(free)
    assert sorted(50 - int(sizes[row].sum()) for row in packing.best_fit_decreasing(sizes, 50)) == expected


def test_empty_tables(docs, spec):
    none = docs.limit(0)
    for made in (tokens.round_trip(none, spec), lines.drop_repeated_lines(none), mixing.mix(none), repeats.removed_words(none), quality.judge(none),
                 near_duplicates.near_duplicates(none), language.identify(none, language.fit(none)), packing.pack(none, b"YQ== 0")):
        assert made.count() == 0
