"""The text operators against plain versions of the same rules, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentio.llm import (
    bag_minhash, decontamination, jobs, language_model, line_dedup, near_duplicates, packing, personal_data, quality, repeated_passages,
    token_counts, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, id string, rows string"
SPACE = " \t\n\x0b\f\r"


def words(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    r = random.Random(seed)
    return ["w" + str(r.randrange(vocabulary)) for _ in range(n)]


def docs_of(spark, texts, lang="en"):
    """Documents with ids from 0 and extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


ODD = [None, "", " \n\t\n", "é", "word", "a\nb\n", "same text", "same text", "ÉÉ çà " * 30, "\r\n", "x" * 3000]


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_common_lines_match_a_plain_version(spark):
    r = random.Random(1)
    pool = ["Terms of use", " terms OF use\t", "Äpfel", "äpfel", "", "  ", "Home | About", "K", "K"] + [f"line {i}" for i in range(30)]
    texts = ["\n".join(r.choices(pool, k=r.randrange(1, 9))) for _ in range(60)] + ODD
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(SPACE))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    got = by_id(line_dedup.drop_common_lines(docs_of(spark, texts), min_docs=5))
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 5]
        assert (got[i].text, got[i].line_stats.n_lines, got[i].line_stats.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].id == "x"


def test_quality_measures_match_a_plain_version(spark):
    r = random.Random(2)
    texts = [" ".join(words(i, r.randrange(5, 60), 4 if i % 2 else 500)) + r.choice(["", "\n#*$ a|b\n#*$ a|b\n"]) for i in range(40)]
    texts += [" ".join(["a b c d e f g h"] * 5), "q " * 50, *ODD]
    got = by_id(quality.with_measures(docs_of(spark, texts)))
    for i, t in enumerate(texts):
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in t.split("\n") if x.strip(SPACE)]
        m = got[i].measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)), (i, t[:80])


def test_cutoffs_keep_their_promise(spark):
    assert quality.binomial_tail(2, 10, 0.3) == pytest.approx(sum(math.comb(10, i) * 0.3**i * 0.7 ** (10 - i) for i in range(3)))
    assert quality.certified_cutoff([3.0, 2.0, 1.0], [0, 1, 60], 1000, 0.01, 0.01) == 2.0
    assert quality.certified_cutoff([3.0], [0], 20, 0.01, 0.01) is None
    clean = [" ".join(words(i, 40)) for i in range(900)]
    junk = [" ".join(w + "###" for w in words(i, 40)) for i in range(50)]
    docs = docs_of(spark, clean + junk + ODD)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(900)] + [(None, 1, 0)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert kept >= set(range(900)) and not kept & set(range(900, 950)) and None not in kept
    few = quality.judge(docs, labels.limit(0))
    assert few.where("kept").count() >= 950


def test_every_good_document_counts_for_the_cutoffs(spark):
    """A language with 2 % of 35,000 good documents has enough of them for cutoffs of its own."""
    text = " ".join(words(1, 40))
    docs = spark.range(35_000).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("lang"))
    cutoffs = quality.fit_cutoffs(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert set(cutoffs) == {"small", "large"} and set(cutoffs["small"]) == set(quality.CUTOFFS)


def test_binomial_tail_of_very_many_documents():
    assert quality.binomial_tail(10**7, 10**9, 0.01) == pytest.approx(0.5, abs=1e-3)
    assert quality.binomial_tail(10**8, 10**9, 0.01) == pytest.approx(1, abs=1e-3)
    assert quality.binomial_tail(9 * 10**6, 10**9, 0.01) < 1e-9


def test_token_counts_equal_the_library(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's a  test,\n\nisn't it?  ", " lead", "tail ", "a<|endoftext|>b <|endoftext|> c", "x y   z", "1 234,5 \t ü\n é", "日本 語", *ODD, *ODD]
    texts += ["".join(random.Random(i).choices(" \n\tab1.'é \x1c<|", k=60)) for i in range(300)]
    cache = f"{scratch}/token_cache"
    plain = Tokenizer.from_file(path)
    for _ in range(2):  # the second time from the cache
        got = by_id(token_counts.count_tokens(docs_of(spark, texts), path, cache))
        for i, t in enumerate(texts):
            assert (got[i].n_bytes, got[i].n_tokens) == (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)), repr(t)
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in texts}) == stored.select("digest").distinct().count()


def test_signatures_estimate_the_weighted_overlap():
    r = np.random.default_rng(3)
    a = np.repeat(r.integers(0, 2**62, 80, dtype=np.uint64), r.integers(1, 9, 80))
    b = np.concatenate([a[60:], np.repeat(r.integers(0, 2**62, 20, dtype=np.uint64), 3)])
    s = bag_minhash.signatures([a, b, a[:0]], 8192)
    assert (s[0] == s[1]).mean() == pytest.approx(bag_minhash.overlap(a, b), abs=0.03)
    assert not s[2].any()
    long = [str(i).encode() for i in range(bag_minhash.BLOCK + 50)]
    assert len(set(bag_minhash.shingles(long).tolist())) == len(long) - 4


def _components(n, links):
    parent = list(range(n))
    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(n)]


def test_near_copies_match_all_pairs(spark, monkeypatch):
    r = random.Random(4)
    texts = []
    for g in range(12):
        base = words(g, 120)
        for _ in range(r.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(r.randrange(0, 7)):
                copy[r.randrange(len(copy))] = "new" + str(r.random())
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper() + ".", *ODD]
    sets = [bag_minhash.text_shingles(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if bag_minhash.overlap(sets[i], sets[j]) >= 0.8]
    got = by_id(near_duplicates.near_duplicate_groups(docs_of(spark, texts)))
    assert [got[i].group_id for i in range(len(texts))] == _components(len(texts), links)
    odd = docs_of(spark, texts).where("doc_id < 5").union(spark.createDataFrame([(None, "a", "en", "", ""), (7, "a b", "en", "", ""), (7, "a b", "en", "", "")], SCHEMA))
    monkeypatch.setattr(near_duplicates, "FEW", 0)  # compare as in very large buckets
    assert by_id(near_duplicates.near_duplicate_groups(docs_of(spark, texts))) == got
    monkeypatch.setattr(near_duplicates, "PICKS", 1)
    monkeypatch.setattr(near_duplicates, "CELL", 2000)  # cut buckets into several cells
    assert by_id(near_duplicates.near_duplicate_groups(docs_of(spark, texts))) == got
    kept = near_duplicates.keep_one_per_group(odd)
    assert kept.columns == odd.columns and kept.where("doc_id = 7").count() == 1 and kept.where("doc_id is null").count() == 1
    assert near_duplicates.near_duplicate_groups(odd.limit(0)).count() == 0


def test_a_cell_finds_every_link_between_its_groups():
    base = words(1, 60)
    texts = [" ".join(base[:k] + words(k, 60 - k)) for k in range(40, 60)] + [" ".join(words(2, 30) * 3), " ".join(words(2, 30) * 4), "", "one word"]
    sets = [bag_minhash.text_shingles(t) for t in texts]
    n = len(texts)
    cell = pa.table({"asks": [True] * n + [False] * n, "part": [*range(n)] * 2, "text": texts * 2})
    links = near_duplicates._groups_alike(0.8)(cell)
    want = {(i, j) for i in range(n) for j in range(n) if i != j and len(sets[i]) and bag_minhash.overlap(sets[i], sets[j]) >= 0.8}
    assert set(zip(*links.to_pydict().values(), strict=True)) == want and len(want) >= 30
    assert near_duplicates._groups_alike(0.8)(cell.slice(0, n)).num_rows == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(25)] + [(100, 101)], "a bigint, b bigint")
    got = {r.node: r.component for r in near_duplicates.connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(26)}, 100: 100, 101: 100}


def test_size_estimates_stay_small_over_many_passes(spark, capsys):
    chain = spark.range(20_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = near_duplicates.connected_components(chain)
    assert [tuple(r) for r in found.groupBy("component").count().collect()] == [(0, 20_001)]
    capsys.readouterr()
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^ ,)]+)", capsys.readouterr().out)
    # Digits of the estimated bytes.
    assert sizes and max(int(x.partition("E+")[2] or 0) for x in sizes) < 500


# The addresses and numbers in these texts are made up for the test.
PERSONAL = [
    "write a.b@mail.example.com, or x@y or @z.com a@b.c@d.e", "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0255", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111 1111  1111 1111",
    "+1 (017) 555-0123, +49 30 1234567 12, +1 2 +123456789012345678", "é +1 (017) 555-0123", "9" * 4000, "a" * 4000 + "@", "1.1.1." * 500,
]


def test_strict_spans_match_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    def ok(kind, x):
        digits = re.sub("[^0-9]", "", x)
        if kind == "ip":
            return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in x.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15
    random_texts = ["".join(random.Random(i).choices("0123456789.@+- ()ab4", k=70)) for i in range(400)]
    for t in PERSONAL + random_texts:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, t) if ok(k, m[0])]
        assert personal_data.strict_spans(t) == want, t[:90]


def test_looser_personal_data_is_learned(spark):
    r = random.Random(5)
    number = lambda: f"({r.randrange(100, 999)}) 555-{r.randrange(1000, 9999)}"
    texts = [f"{' '.join(words(i, 8))} call +1 {number()} or mail u{i}@mail.example.com {i} of 2017-04-{i % 28 + 1:02d}" for i in range(400)]
    texts += [f"{' '.join(words(1, 8))} call {number()} today", "mail bob (at) mail.example.com now", *PERSONAL[:5], *ODD]
    got = by_id(personal_data.find_personal_data(docs_of(spark, texts)))
    assert len(got) == len(texts)
    assert "phone" in got[400].spans and got[400].strict_spans == "" and "email" in got[401].spans
    assert all(set(filter(None, r.strict_spans.split(","))) <= set(r.spans.split(",")) for r in got.values())
    assert got[10].spans.count(":") == 4


def test_spans_of_one_score_are_accepted_together():
    best = personal_data.lowest_threshold
    assert best([(0.9, 99, 100), (0.8, 1, 1)], 0.99) == 0.8
    assert best([(0.9, 84, 100), (0.8, 5, 5)], 0.99) == best([], 0.99) == math.inf
    assert best([(0.9, 10, 10), (0.8, 80, 100), (0.7, 1, 1)], 0.99) == 0.9


def test_numbers_that_fail_the_card_check_are_no_cards(spark):
    r = random.Random(11)
    number = lambda: " ".join(str(r.randrange(1000, 9999)) for _ in range(4))
    passes = lambda x: personal_data.luhn(x.replace(" ", ""))
    numbers = [next(x for x in iter(number, None) if passes(x) == (i % 6 > 0)) for i in range(600)]  # made up; a sixth fail the check
    got = by_id(personal_data.find_personal_data(docs_of(spark, [f"{' '.join(words(i, 6))} card {x} thanks" for i, x in enumerate(numbers)])))
    assert all(("card:" in got[i].spans) == passes(x) for i, x in enumerate(numbers))


def test_toxic_documents_and_sentences_are_found(spark):
    r = random.Random(6)
    bad = ["grumbus", "snarkle", "vexo"]  # insults made up for the test
    texts, labels = [], []
    for i in range(500):
        sentences = [" ".join(words(1000 * i + k, 8, 300)) for k in range(r.randrange(2, 12))]
        toxic = i % 5 == 0
        if toxic:
            sentences[1] += f" {r.choice(bad)} you {r.choice(bad)}"
        texts.append(". ".join(sentences)), labels.append(int(toxic))
    docs = docs_of(spark, texts + ODD)
    marked = spark.createDataFrame([(i, 1, t) for i, t in enumerate(labels) if i < 350], "doc_id bigint, quality int, toxic int")
    model = toxicity.fit(docs, marked)
    got = by_id(toxicity.score_toxicity(docs, model))
    assert all((got[i].score >= 0.7) == bool(labels[i]) for i in range(350, 500))
    assert got[400].sentences == [1] and 0 <= got[500].score < 0.2
    assert {x.score for x in toxicity.score_toxicity(docs, toxicity.fit(docs, marked.limit(0))).collect()} == {0.0}


def test_language_model_counts_and_learns_context(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    r = random.Random(7)
    # Words of two alternating kinds: the kind of a word follows from the one before.
    texts = [" ".join(f"{'ab'[k % 2]}{r.randrange(8)}" for k in range(r.randrange(5, 60))) + " Rare" + str(i % 9) for i in range(600)] + ODD
    docs = docs_of(spark, texts)
    model = language_model.fit(docs.where("doc_id % 4 > 0"))
    got = by_id(language_model.score_texts(docs, model))
    tokens = [[w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (n, v)
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(counts[w] > 0 for w in t)), texts[i]
        assert got[i].base_score == pytest.approx(base, abs=1e-6)
    held = range(0, 600, 4)
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 0.1 * sum(got[i].n_tokens for i in held)
    twice = language_model.score_texts(docs.where("doc_id = 5").union(docs.where("doc_id = 5")), model).collect()
    assert len(twice) == 2 and twice[0].base_score == pytest.approx(got[5].base_score)
    assert language_model.score_texts(docs.limit(3), language_model.fit(docs.limit(0))).count() == 3


def test_a_text_does_not_vouch_for_itself(spark):
    texts = [" ".join(words(i, 60, 400)) for i in range(400)]
    docs = docs_of(spark, texts)
    trained = F.col("doc_id") % 4 > 0
    got = by_id(language_model.score_texts(docs, language_model.fit(docs.where(trained)), trained=trained))
    per_token = lambda ids: np.mean([got[i].score / got[i].n_tokens for i in ids])
    seen, held = per_token(i for i in range(400) if i % 4), per_token(range(0, 400, 4))
    assert abs(seen - held) < 0.05 * abs(held)


def test_own_counts_match_a_plain_count():
    places, sizes = np.array([[0, 1, 0, 0, 1], [2, 2, 3, 2, 2]]), np.array([3, 2])
    assert language_model._own_counts(places, sizes).tolist() == [[2, 1, 2, 1, 1], [2, 2, 1, 2, 2]]


def test_held_out_texts_score_alike_with_and_without_the_training_texts(spark):
    docs, trained = docs_of(spark, [" ".join(words(i, 40, 60)) for i in range(90)] + ODD), F.col("doc_id") % 3 > 0
    model = language_model.fit(docs.where(trained))
    among, alone = by_id(language_model.score_texts(docs, model, trained=trained)), by_id(language_model.score_texts(docs.where(~trained), model))
    assert len(among) == 90 + len(ODD) and set(alone) == {i for i in among if i % 3 == 0}
    assert all(tuple(alone[i]) == pytest.approx(tuple(among[i])) for i in alone)


def test_words_are_numbered_as_a_plain_split_does():
    texts = [t or "" for t in ODD] + ["A b\ta", "tail ", " head", "x\x0b\x1cY\x85 \xa0z", "next"]
    distinct, number, sizes = language_model._numbered(pa.array(texts))
    split = [t.encode().lower().split() for t in texts]
    assert [distinct[i].as_py() for i in number.tolist()] == [w for t in split for w in t]
    assert sizes.tolist() == [len(t) + 1 for t in split]


def test_context_keys_travel_in_few_bytes():
    bits = 6
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 58, 10_000, dtype=np.uint64))
    packed = language_model._packed_keys(keys, bits, language_model.KEY_BITS)
    kept = keys << np.uint64(bits) >> np.uint64(64 - language_model.KEY_BITS)
    assert (np.cumsum(language_model._unpacked(packed), dtype=np.uint64) == kept).all()
    assert len(packed) < 3.7 * len(keys)


def test_language_model_learns_which_rare_word_follows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    monkeypatch.setattr(language_model, "PART_TOKENS", 500)
    r = random.Random(9)
    # 300 equally frequent words, each always followed by its own partner.
    texts = [" ".join(f"x{k} y{k}" for k in r.choices(range(300), k=20)) for _ in range(600)]
    model = language_model.fit(docs_of(spark, texts))
    pairs = [f"x{k} y{k + other}" for k in range(100) for other in (0, 1)]
    got = by_id(language_model.score_texts(docs_of(spark, pairs), model))
    assert all(got[i].score > got[i + 1].score + 1 for i in range(0, 200, 2))


def test_refined_probabilities_add_up_to_one():
    after = np.array([5, 0, 2, 1])
    counts = np.array([np.full(4, 8), after, np.full(4, 3), [0, 3, 0, 0], np.zeros(4), np.zeros(4)])
    assert (10 ** language_model._refined(np.log10([0.1, 0.2, 0.3, 0.4]), counts)).sum() == pytest.approx(1)


def test_boundaries_waste_the_least(spark):
    from itertools import combinations

    r = random.Random(8)
    for n in (1, 2, 5, 9, 12):
        lengths = np.array(sorted(r.sample(range(1, 200), n)))
        counts = np.array([r.randrange(1, 50) for _ in range(n)])
        for buckets in (1, 2, 3, 4):
            cost = lambda ends: sum(int(c) * (min(e for e in ends if e >= x) - int(x)) for x, c in zip(lengths, counts))
            least = min(cost([*some, int(lengths[-1])]) for k in range(buckets) for some in combinations(map(int, lengths[:-1]), k))
            ends = packing.best_boundaries(lengths, counts, buckets)
            assert len(ends) <= buckets and ends == sorted(ends) and cost(ends) == least
    rows = spark.createDataFrame([(i if i % 50 else None, r.choice([None, 0, 5, 70, 300, 900, 5000])) for i in range(500)], "doc_id bigint, n int")
    got = packing.pack(rows, "n", buckets=3, batch_tokens=2048).collect()
    assert len(got) == 500
    batches = defaultdict(list)
    for x in got:
        assert (x.n or 0) <= x.padded_length
        batches[x.batch].append(x.padded_length)
    assert sorted(batches) == list(range(len(batches)))
    assert all(len(set(b)) == 1 and (sum(b) <= 2048 or len(b) == 1) for b in batches.values())
    assert packing.pack(rows.limit(0), "n").count() == 0


def test_batches_are_packed_by_tokens(spark, scratch):
    import corpus_pipeline
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    texts = ["the same words again " * 40, "日本語の文章" * 30, "", None]
    docs = docs_of(spark, texts)
    docs.write.parquet(f"{scratch}/packed/documents.parquet")
    expected = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for got in (jobs.length_buckets(spark, f"{scratch}/packed"), corpus_pipeline.training_batches(spark, docs, f"{scratch}/packed")):
        assert {r.doc_id: r.length for r in got.collect()} == expected


def _without_repeats(texts, length=50):
    first = {}
    raw = [(t or "").encode() for t in texts]
    for i, t in enumerate(raw):
        for k in range(len(t) - length + 1):
            first.setdefault(t[k : k + length], i)
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if first[t[k : k + length]] < i:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), int(gone.sum()), int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum()), hashlib.sha256(kept).hexdigest()


def test_repeated_passages_match_a_plain_version(spark, monkeypatch):
    r = random.Random(9)
    source = " ".join(words(1, 3000, 900))
    texts = []
    for i in range(80):
        parts = []
        for _ in range(r.randrange(1, 6)):
            at = r.randrange(len(source) - 400)
            parts += [source[at : at + r.choice([48, 49, 50, 51, 60, 85, 300])], " ".join(words(i * 100 + len(parts), 20))]
        texts.append("".join(parts))
    texts += ["ab" * 200, "ab" * 300, "x" * 500, "x" * 49, texts[3], "ü" * 60, "ü" * 70, *ODD]
    for piece, block in ((1 << 19, 5000), (128, 7)):  # also with texts cut into many pieces, compared in small blocks
        monkeypatch.setattr(repeated_passages, "PIECE", piece)
        monkeypatch.setattr(repeated_passages, "STRETCHES", block)
        got = by_id(repeated_passages.remove_repeated_passages(docs_of(spark, texts), filter_bits=1 << 15))
        for i, want in enumerate(_without_repeats(texts)):
            assert tuple(got[i])[1:5] == want, i
    assert repeated_passages.remove_repeated_passages(docs_of(spark, texts).limit(0)).count() == 0


def test_buckets_of_passages_travel_in_few_bytes():
    texts = [" ".join(words(i, 600, 90_000)) for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    sent = list(repeated_passages._grams_by_document(50, 1 << 28)(iter([batch])))
    distinct = len(set(np.concatenate([repeated_passages.stretches(repeated_passages._bytes(t), 50)[0] for t in texts]).tolist()))
    assert sum(b.nbytes for b in sent) < 5 * distinct


def test_buckets_are_counted_alike_however_many_are_held(monkeypatch):
    r = np.random.default_rng(4)
    bits, rows, owners = 1 << 15, [], defaultdict(set)
    for i in range(40):
        bucket, content = r.integers(0, bits, 300).astype(np.uint64), r.integers(0, 2, 300).astype(np.uint64)
        rows.append(repeated_passages._by_range(bucket, np.full(300, i), content, bits))
        for b, c in zip(bucket.tolist(), content.tolist(), strict=True):
            owners[b].add((i, c))
    shared = {b for b, x in owners.items() if len({i for i, _ in x}) > 1}
    mixed = {b for b in shared if len({c for _, c in owners[b]}) > 1}
    for held in (1 << 22, 500):
        monkeypatch.setattr(repeated_passages, "HELD", held)
        [found] = repeated_passages._counted(iter(rows))
        for want, column in ((shared, 1), (mixed, 2)):
            places = np.unpackbits(np.frombuffer(found.column(column)[0].as_py(), np.uint8), bitorder="little")
            assert set(np.flatnonzero(places).tolist()) == want


def test_rearranged_benchmark_items_are_found(spark, monkeypatch):
    items = [" ".join(words(i, 40)) for i in range(6)] + ["too short", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    a, b = items[1].split(), items[2].split()
    filler = " ".join(words(99, 200, 90_000))
    texts = [f"{filler} {items[0].upper()}! {filler}", " ".join(a[20:]) + filler + " " + " ".join(a[:20]), f"{filler} {' '.join(b[:15])} {filler}", filler, *ODD]
    for block in (2_000_000, 50):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        got = {r.doc_id: (r.item_id, r.coverage) for r in decontamination.contaminated(docs_of(spark, texts), benchmark).collect()}
        assert set(got) == {0, 1} and got[0] == (0, 1.0) and got[1][0] == 1 and got[1][1] >= 0.9
    assert decontamination.contaminated(docs_of(spark, texts), benchmark.limit(0)).count() == 0
    short = spark.createDataFrame([(7, "Capital of Peru?"), (8, "日本で一番高い山は何ですか")], "item_id bigint, text string")
    texts = ["the capital of Peru is", "capital of Peru", "of Peru capital", "問題:日本で一番高い山は何ですか。富士山", "山は高い", None]
    got = {r.doc_id: r.item_id for r in decontamination.contaminated(docs_of(spark, texts), short).collect()}
    assert got == {0: 7, 1: 7, 3: 8}
    assert decontamination.tiled(list("abcdefgh"), list("efghxabcd"), [(0, 5), (4, 0)], 4) == 8
