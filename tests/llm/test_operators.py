"""The training-data operators on small made-up rows, checked against plain Python."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from alertlake.llm import (decontamination, embedding_dedup, language_id, line_dedup, mixing, ngram_join,
                           quality, suffix_dedup, token_counts, url_filter)
from alertlake.operators import components

DOCS = "doc_id long, text string, lang string, source string, extra int"
SYLLABLES = "ba ko ri tu me la so ni pe du".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, empty and very long texts."""
    base = prose(1, 120)
    texts = [base, base, base + " end", base.replace("ba", "BA", 1), prose(2, 80), "", None, "  \n ", "short", "short",
             prose(3, 6000), "la " * 900, prose(4, 50) + "\n" + base, "\n".join(prose(5, 20) for _ in range(3)), "123 456"]
    return [(i, t, ("a", "b", None)[i % 3], ("x", None, "y")[i % 3], i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (5, 5), (None, 4), (3, 1), (8, 7), (7, 12)], "a long, b long")
    assert by_id(components.connected_components(edges)) == {1: (1,), 2: (1,), 3: (1,), 7: (7,), 8: (7,), 9: (7,), 12: (7,)}


@pytest.mark.parametrize("many", [suffix_dedup.MANY, 5, 1])
def test_suffix_dedup_equals_brute_force(spark, rows, many):
    line = prose(6, 30)  # made-up documents that share one line amid text of their own
    rows = rows + [(len(rows) + i, f"{prose(100 + i, 15)}\n{line}\n{prose(200 + i, 15)}", None, None, None) for i in range(20)]
    docs = spark.createDataFrame(rows, DOCS)
    seen, want = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        hit = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                hit[k:k + 100] = True
            seen.add(raw[k:k + 100])
        runs = int((np.diff(np.concatenate([[0], hit])) == 1).sum())
        want[i] = (hashlib.sha256(bytes(np.frombuffer(raw, np.uint8)[~hit])).hexdigest(), len(raw), int(hit.sum()), runs)
    got = {i: (hashlib.sha256(bytes(r[0])).hexdigest(), *r[1:]) for i, r in by_id(suffix_dedup.remove_repeats(docs, many=many)).items()}
    assert got == want


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_ngram_join_equals_brute_force(spark, words, percent):
    draw = random.Random(words)
    texts = ["", None, "one", "one", "one two"]
    for seed in range(12):  # groups of near copies around one text
        base = prose(seed, draw.randint(3, 60)).split()
        for _ in range(15):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(SYLLABLES) * 3
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(found[k:k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(ngram_join.join_texts(df, words, percent)) == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_as_many_combinations_as_the_join_asks_for(percent):
    draw = np.random.default_rng(percent)
    for _ in range(400):
        union = draw.choice(1 << 40, draw.integers(1, 500), replace=False).astype(np.uint64)
        apart = draw.integers(0, len(union) * (100 - percent) // 100 + 1)
        left = draw.integers(0, apart + 1)  # shingles that only the first set lacks; the second lacks the others
        first, second = union[left:], np.delete(union, np.arange(left, apart))
        starts = np.cumsum([0, len(first), len(second)])
        shared = False
        levels = list(ngram_join.combinations(np.concatenate([first, second]), starts, percent))
        for keys, of, least in levels:
            for other_keys, other_of, other_least in levels:
                both = np.intersect1d(keys[of[0]:of[1]], other_keys[other_of[1]:other_of[2]])
                shared = shared or len(both) >= max(least[0], other_least[1])
        assert shared, (len(first), len(second), apart)


def test_pairs_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    """Copies of one text made up for the test, with 1 to 12 of their 150 words changed: many are near no other one."""
    compare, compared = ngram_join._compare, []

    def counted(docs, pairs, words, percent):
        compared.append(pairs.count())
        return compare(docs, pairs, words, percent)

    monkeypatch.setattr(ngram_join, "_compare", counted)
    draw, base, copies = random.Random(5), prose(5, 150).split(), []
    for _ in range(1200):
        copy = list(base)
        for _ in range(draw.randint(1, 12)):
            copy[draw.randrange(len(copy))] = draw.choice(SYLLABLES) * 3
        copies.append(" ".join(copy))
    totals = []
    for count in (300, 600, 1200):
        compared.clear()
        ngram_join.join_texts(spark.createDataFrame(list(enumerate(copies[:count])), "doc_id long, text string"), 3, 90).collect()
        totals.append(sum(compared))
    assert totals[1] < 2.6 * totals[0] and totals[2] < 2.6 * totals[1], totals


def test_large_sets_are_looked_up_in_few_bands(spark):
    """Made-up sets of 8000 shingles, each with 3000 differences from a central set."""
    rows = [(1, key, s, False, 8000, 3000, s, key, 2000) for s in (1, 2) for key in range(20)]
    differences = spark.createDataFrame(rows, "hub long, key long, set long, similar boolean, size long, far long, component long, place long, reach long")
    seekers, found = ngram_join._lookups(differences)
    assert seekers.count() <= 4 * len(rows)  # two bands, each for sets near the central set and for others
    assert {tuple(r) for r in ngram_join._sharing_differences(seekers, found, 80).collect()} == {(1, 2)}


def test_sketches_tell_sets_of_a_thousand_shingles_apart(spark):
    shingles = np.arange(1500, dtype=np.uint64)
    sets = [shingles[:1000], shingles[50:1050], shingles[500:]]  # the second is similar to the first, the third is not
    sketches = ngram_join._sketches(np.concatenate(sets), np.array([0, 1000, 2000, 3000])).reshape(3, -1).tolist()
    pairs = spark.createDataFrame([(sketches[0], 1000, s, 1000) for s in sketches], "a array<long>, m long, b array<long>, n long")
    assert [r[0] for r in pairs.select(ngram_join._can_be_similar("a", "m", "b", "n", 80)).collect()] == [True, True, False]


def test_differences_that_many_sets_share_bring_few_of_them_together(spark):
    """Made-up sets around a central one: all lack its first shingles and one of six passages, and have shingles of their own. Every tenth has a near copy."""
    hub, joined = set(range(300)), []
    for count in (120, 240, 480):
        sets = [hub - set(range(40)), hub - set(range(70))]  # near each other, but only the first is near the central set
        for k in range(count):
            sets.append(hub - set(range(60)) - set(range(60 + k % 6 * 40, 100 + k % 6 * 40)) | set(range(1000 * k + 1000, 1000 * k + 1060)))
            if k % 10 == 0:
                sets.append(sets[-1] - {1000 * k + 1000, 299 - k % 7} | {1000 * k + 1100})

        def near(a, b):
            return 100 * len(a & b) >= 80 * len(a | b)

        members = spark.createDataFrame([(-1, i, near(hub, x), len(x), len(hub ^ x), sorted(hub ^ x), -1 if near(hub, x) else i) for i, x in enumerate(sets)],
                                        "hub long, set long, similar boolean, size long, far long, differ array<long>, component long")
        seekers, found = ngram_join._lookups(ngram_join._rarest_differences(members, 80))
        joined.append(seekers.join(found, ["hub", "key", "band"]).count())
        pairs = {tuple(r) for r in ngram_join._sharing_differences(seekers, found, 80).collect()}
        links = {(i, j) for j, y in enumerate(sets) for i, x in enumerate(sets[:j]) if near(x, y)}
        assert len(links) > count // 10 and links <= pairs
        assert len(pairs) < 2 * len(links)
    assert joined[1] < 2.6 * joined[0] and joined[2] < 2.6 * joined[1], joined


def test_embedding_links(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 16))
    x = [(base[i % 20] + draw.normal(size=16) * 0.1 * (i % 4)).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(i, v, i % 2) for i, v in enumerate(x)] + [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, x[0], None)]
    got = by_id(embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=16))
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(200) % 2
    links = ((unit @ unit.T >= 0.93) & (same[:, None] == same)).sum(1) - 1
    assert sum(got[i][0] for i in range(200)) >= 0.9 * links.sum() and all(got[i][0] <= links[i] for i in range(200))
    assert all(got[i] == (0, i, True) for i in (*range(900, 906), 950))


def test_vectors_just_near_enough_are_linked(spark):
    """A neighbour at a cosine of 0.931 for each of 1,500 random directions, and one at 0.929 for as many others."""
    draw = np.random.default_rng(2)
    base, away = draw.normal(size=(2, 3000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away -= (away * base).sum(1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = np.where(np.arange(3000) < 1500, 0.931, 0.929)[:, None]
    x = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * away])
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = by_id(embedding_dedup.link_vectors(rows, 0.93))
    linked = [k for k in range(1500) if got[3000 + k] == (1, k, False) and got[k] == (1, k, True)]
    assert len(linked) >= 0.99 * 1500
    assert all(got[k] == (0, k, True) for k in (*range(1500, 3000), *range(4500, 6000)))


def test_runs_of_spaces_count_as_in_the_whole_text():
    """Random texts, split into words or not, with pieces of several spaces."""
    pieces = [("\u2581" * k, -1.0 - k / 9) for k in range(1, 6)] + [("\u2581a", -1.5), ("a", -2.0), ("b", -2.5), ("\u2581\u2581ab", -2.2), ("ba", -2.1)]
    words, draw = token_counts.WordCounts(pieces), random.Random(3)
    assert words.total("a    b") == words.count("\u2581a\u2581\u2581\u2581\u2581b") == 3
    for _ in range(500):
        text = "".join(draw.choices("ab   ", k=draw.randint(1, 20)))
        assert words.total(text) == words.count("\u2581" + text.removeprefix(" ").replace(" ", "\u2581")), repr(text)
    crossing = token_counts.WordCounts([*pieces, ("a\u2581b", -0.1)])
    assert crossing.total("a b") == crossing.count("\u2581a\u2581b") == 2


def test_tiling_finds_reordered_passages(spark):
    a, b = prose(7, 12), prose(8, 12)
    leaks = decontamination.find_leaks(
        spark.createDataFrame([(1, f"{prose(9, 30)} {b.upper()} {prose(10, 9)} {a}"), (2, prose(11, 60)), (3, None), (None, a)], "doc_id long, text string"),
        spark.createDataFrame([(5, f"{a} {b}"), (6, "too short"), (7, None)], "item_id long, text string"))
    assert [tuple(r) for r in leaks.collect()] == [(1, 5, 1.0, 2, 12)]


def test_token_counts_equal_the_tokenizers_library():
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("▁", -3.0), *((s, -2.0) for s in SYLLABLES), *((c, -4.0) for c in "bakoritumelsnpd"), ("▁ba", -2.5), ("bako", -4.0), ("kori", -3.5)]
    low = min(score for _, score in pieces)
    exact = Tokenizer(models.Unigram([("<unk>", low), *pieces, *((f"<0x{b:02X}>", low) for b in range(256))], 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    words = token_counts.WordCounts(pieces)
    for text in ("", " ", "  ba", prose(1, 200), "bakori \n x日本 ba", "é🙂"):
        assert words.total(text) == len(exact.encode(text, add_special_tokens=False).ids), text


def test_url_blocks_pass_to_aliases(spark):
    pages = spark.createDataFrame([(1, "https://A.bad.org/x?q"), (2, "http://b.org"), (3, "http://good.org/x"), (4, None), (5, "no url")], "page_id long, url string")
    links = spark.createDataFrame([("http://b.org", "http://hop.org"), ("http://hop.org", "https://A.bad.org/x?q")], "url string, to string")
    rules = (url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "good.org", "/"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, links, rules).collect()}
    assert got == {1: ("a.bad.org", "/x", "bad.org/", "block"), 2: ("b.org", "", None, "block"), 3: ("good.org", "/x", "good.org/", "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_url_verdicts_equal_brute_force(spark):
    """An allowed member protects its aliases without a rule, but not those that a rule blocks themselves."""
    draw = random.Random(11)
    urls = [f"http://{host}/{i}" for i in range(40) for host in ("bad.org", "good.org", "x.org", "y.org", "z.org")]
    links = [(draw.choice(urls), draw.choice(urls)) for _ in range(110)]
    group = {u: u for u in urls}
    for a, b in links:
        old, new = group[a], group[b]
        group = {u: new if g == old else g for u, g in group.items()}
    own = {u: {"bad.org": "block", "good.org": "allow"}.get(u.split("/")[2]) for u in urls}
    members = {g: {own[u] for u in urls if group[u] == g} for g in group.values()}
    wanted = {u: own[u] or ("block" if "block" in members[group[u]] and "allow" not in members[group[u]] else "allow") for u in urls}
    assert any(own[u] is None and {"block", "allow"} <= members[group[u]] for u in urls)
    assert any(own[u] is None and wanted[u] == "block" for u in urls)
    rules = (url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "good.org", "/"))
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(links, "url string, to string"), rules)
    assert {r.url: r.verdict for r in got.collect()} == wanted


def test_mix_keeps_to_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 40), ("a", "b", "c", None)[min(i % 7, 3)]) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    for _, g in got.groupby("source", dropna=False):
        assert abs(g["taken"].sum() / g["target"].iat[0] - 1) < 0.03
    again = mixing.mix_sources(df.repartition(5)).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()


def test_line_dedup_removes_later_copies_only(docs, rows, spark):
    shared = "\n".join(prose(s, 12) for s in range(200, 240))
    own = [f"{prose(40 + i, 9)}\n{prose(60 + i, 9)}\n{shared}\n{prose(80 + i, 9)}" for i in range(3)]
    got = by_id(line_dedup.dedup_lines(spark.createDataFrame(list(enumerate([*own, own[0], None, ""])), "doc_id long, text string"), least=1))
    assert got[0] == (own[0], 0) and got[3][0] == "" and got[4] == (None, 0) and got[5] == ("", 0)
    for i in (1, 2):
        assert got[i][1] > 0 and set(got[i][0].split("\n")) < set(own[i].split("\n")) and prose(40 + i, 9) in got[i][0]


@pytest.mark.parametrize("size", [12, 3])
def test_line_dedup_removes_short_passages_whole(spark, size):
    texts, want = [], []
    for n in range(2, 7):  # made-up passages of n lines, each between lines of its own in three documents
        shared = [prose(1000 * n + k, size if n > 2 else 12) for k in range(n)]
        shared[-1] += " " + prose(n, 12)
        for i in range(3):
            before, after = ([prose(10000 * n + 100 * i + 50 * side + k, 9) for k in range(i + side)] for side in (0, 1))
            texts.append("\n".join([*before, *shared, *after]))
            want.append((texts[-1], 0) if i == 0 else ("\n".join(before + after), 1))
    got = by_id(line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i] for i in range(len(texts))] == want


def test_classifiers_on_held_out_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = quality.fold(docs["doc_id"], 4) == 2
    model = quality.train(docs.where(~held), labels)
    judged = quality.score_quality(docs.where(held), model).join(labels, "doc_id").toPandas()
    assert ((judged["score"] >= 0.3) == (judged["quality"] == 1)).mean() > 0.9
    said = language_id.identify_language(docs.where(held), language_id.train(docs.where(~held))).toPandas()
    assert (said["lang_pred"] == said["lang"]).mean() > 0.95


def test_documents_without_any_language_label_stay(spark, docs):
    kept = corpus_pipeline.keep_languages(spark, docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) lang"), "")
    assert {r.doc_id for r in kept.collect()} == set(range(15)) - {5, 6, 7, 14}


def test_odd_and_empty_tables(docs, spark):
    network = language_id.ByteGru(["a", "b"])
    said = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, network).collect()}
    assert said[5] == said[6] == said[7] == said[14] == "und" and said[0] in ("a", "b")
    empty = docs.limit(0)
    assert language_id.train(empty) is None
    for found in (suffix_dedup.remove_repeats(empty), ngram_join.join_texts(empty), mixing.mix_sources(empty), line_dedup.dedup_lines(empty),
                  language_id.identify_language(empty, None), token_counts.count_tokens(empty, [("a", 0.0)]),
                  decontamination.find_leaks(empty, empty.selectExpr("doc_id item_id", "text"))):
        assert found.count() == 0
