"""Training-data operators on small made-up rows, against brute force, exact round trips or known answers.

Tables include nulls, empty and long texts, repeated rows, ties, no rows at all, and extra columns
whose names clash with those of the operators.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from canopy.llm import decontamination, language, licenses, line_dedup, near_duplicates, packing, page_text, toxicity, url_filter, vector_search
from canopy.llm.components import connected_components
from canopy.llm.queries import default_tokenizer

DOCS = "doc_id long, text string, score string, n_lines string, hashes string"
AZ = {i: i + 32 for i in range(65, 91)}


def docs(spark, rows):
    """Rows of (doc_id, text) with extra columns that clash with names used inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], DOCS)


def made_up_text(rng, words=60, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_components_of_chains_loops_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(51, 90)] + [(7, 7), (99, 99), (None, 3), (50, 51)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 50 for i in range(50, 90)} | {99: 99}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_signatures_estimate_similarity():
    sets = [near_duplicates.mix64(np.arange(a, b, dtype=np.uint64)) for a, b in ((0, 900), (100, 1000), (0, 3), (0, 3), (0, 0))]
    marks = near_duplicates.super_minhash([np.sort(s) for s in sets])
    assert abs((marks[0] == marks[1]).mean() - 0.8) < 0.1
    assert (marks[2] == marks[3]).all() and (marks[4] == marks[4].max()).all()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 150])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    rows = [(None, "a b c"), (1, None), (2, ""), (3, " \t\n"), (4, "Solo"), (5, "solo"), (6, "long " * 30_000), (7, "LONG " * 30_000)]
    for group in range(12):
        words = made_up_text(rng).split()
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(words))] = f"edit{rng.random()}"
            rows.append((100 + 10 * group + copy, " ".join(changed)))
    rows += [rows[-1], rows[-1]]
    # One long family: each text is a near copy of the one before, the last ones far from the first.
    words = made_up_text(rng).split()
    for i in range(40):
        words[i] = f"later{i}"
        rows.append((1000 + rng.randrange(10**6), " ".join(words)))

    def pairs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
        return frozenset(zip(words, words[1:])) or frozenset(words)

    sets = {i: pairs(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((root[a], root[b]), reverse=True)
            root = {i: new if r == old else r for i, r in root.items()}
    got = near_duplicates.near_duplicate_groups(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == \
        {(i, len(s), root[i], root[i] == i) for i, s in sets.items()} | {(None, 2, None, True)}
    assert near_duplicates.near_duplicate_groups(docs(spark, [])).isEmpty()


def test_repeated_lines_stay_only_in_the_last_document(spark):
    line, rare, short = "This line is in every document", "Only two documents hold this one", "short line"
    rows = [(i, f"\t{line.upper() if i % 2 else line} \nown line {i} of its own, long enough\n{short}\n{line}") for i in range(300)]
    rows += [(900, rare), (901, rare + "\n"), (902, None), (903, ""), (904, "É" + line[1:]), (None, line), (299, rows[299][1])]
    out = line_dedup.drop_repeated_lines(docs(spark, rows).withColumnRenamed("n_lines", "pos")).collect()
    got = defaultdict(list)
    for r in out:
        got[r["doc_id"]].append((r["text"], r["n_lines"], r["n_dropped"]))
    assert len(out) == len(rows)
    assert got[5] == [(f"own line 5 of its own, long enough\n{short}", 4, 2)]
    assert got[299] == [(rows[299][1], 4, 0)] * 2
    assert got[900] == [(rare, 1, 0)] and got[901] == [(rare + "\n", 2, 0)]
    assert got[902] == got[903] == [("", 1, 0)] and got[None] == [("", 1, 1)]
    assert got[904] == [(rows[304][1], 1, 0)]
    assert line_dedup.drop_repeated_lines(docs(spark, [])).isEmpty()


def test_keep_bitmaps_cover_long_documents(spark):
    lines = [f"shared line number {i} of them" if i % 67 == 0 else f"{i}" for i in range(1000)]
    rows = [(i, "\n".join(lines)) for i in range(3)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs(spark, rows)).collect()}
    assert got[2] == rows[2][1] and got[0] == got[1] == "\n".join(x for x in lines if not x.startswith("shared"))


def test_items_inside_long_documents_are_found(spark):
    rng = random.Random(3)
    items = [(i, made_up_text(rng, 12 + 5 * i, 10_000)) for i in range(10)] + [(90, "too short"), (91, None), (None, "a b c d e f g")]
    rows = [(1, None), (2, ""), (3, "w1 w2 w3 w4")]
    for i, text in items[:10]:
        words = text.split()
        inside = ", ".join(words).upper() if i % 2 else text
        rows += [(10 + i, f"{made_up_text(rng, 3000)} {inside} {made_up_text(rng, 50)}"), (30 + i, " ".join(words[:len(words) // 2]))]
    found = decontamination.find_contained_items(docs(spark, rows + rows[5:6]), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in found.collect()}
    assert got == {(10 + i, i): 1.0 for i in range(10)}


def test_short_items_and_items_without_spaces_are_found(spark):
    items = spark.createDataFrame([(1, "Why not now?"), (2, "日本の首都はどこですか"), (3, "Paris"), (4, " ?"), (5, None)], "item_id long, text string")
    rows = [(1, "He asked: why, not now but then"), (2, "問題：日本の首都はどこですか。答え"), (3, "why now not"), (4, "Comparison of paris"), (5, ""), (6, "日本の首")]
    found = decontamination.find_contained_items(docs(spark, rows), items)
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [(1, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0)]
    assert {r["item_id"] for r in decontamination.find_contained_items(docs(spark, rows), items, least_words=3).collect()} == {1, 2}


def test_packed_pieces_give_back_every_token(spark):
    tokenizer = default_tokenizer()
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (3, "Don't stop, ÉCOLE... x.\u2003日本 <b>!</b>"), (4, made_up_text(rng, 3000)), (4, "again"), (None, "no id")]
    pieces = packing.pack_documents(docs(spark, rows), tokenizer, 1024).collect()
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 1024 and p["offset"] == 0 for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    got = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_tokens"], p["start"])):
        got[p["doc_id"], p["doc_tokens"]] += np.frombuffer(p["ids"], "<u4").tolist()
    plain = Tokenizer.from_str(tokenizer)
    want = [((i, len(ids) + 1), ids + [1]) for i, t in rows for ids in [plain.encode(t or "", add_special_tokens=False).ids]]
    assert dict(got) == dict(want)
    with pytest.raises(ValueError):
        packing.pack_documents(docs(spark, rows), tokenizer, 1000)


def test_a_text_may_start_with_a_mark_after_a_letter():
    tokenizer = default_tokenizer()
    texts = ["abc", ", def", "ghi. jkl", ". x", "a, b"]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    ids, counts = packing.WordTokenizer(tokenizer).encode(data, offsets)
    want = [Tokenizer.from_str(tokenizer).encode(x, add_special_tokens=False).ids for x in texts]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(x) for x in want]


def test_length_buckets_are_folders(spark, scratch):
    packing.write_length_buckets(packing.pack_documents(docs(spark, [(1, "a b c d e")]), default_tokenizer()), f"{scratch}/buckets")
    assert sorted(x for x in os.listdir(f"{scratch}/buckets") if "=" in x) == ["length=2", "length=4"]


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) * rng.exponential(size=(300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[7].tolist()), (400, None), (401, [1.0, None]), (402, [float("nan")] * 8),
                                                              (403, [float("inf")] * 8), (None, [1.0] * 8), (50, vectors[50].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.append(vectors, vectors[7:8], axis=0).astype(np.float32).astype(float)).astype(int)
    got = defaultdict(list)
    for r in vector_search.top_inner_products(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 301, 50))
    for query in (0, 100, 150, 200, 250, 300):
        scores = [(-int(whole[query] @ x), i) for i, x in enumerate(whole) if i != query] + [(-int(whole[query] @ whole[50]), 50)]
        assert got[query] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert vector_search.top_inner_products(table.limit(0), "true").isEmpty()


def test_only_shards_that_can_win_are_searched(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    sent, further = [], vector_search.further_shards

    def noted(*args):
        wanted = further(*args)
        sent.extend(r["shard"] for r in wanted.select("shard").collect())
        return wanted

    monkeypatch.setattr(vector_search, "further_shards", noted)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, 6)) * np.repeat([8, 1, 0.01], [150, 250, 600])[:, None]
    vectors[50] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.top_inner_products(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(256 * vectors).astype(int)
    for query in range(0, 1000, 50):
        assert got[query] == [(i, -s) for s, i in sorted((-int(whole[query] @ x), i) for i, x in enumerate(whole) if i != query)[:5]]
    # Only the vector of zeros, which scores 0 with all others, needs the shortest ones.
    assert sent and sent.count(max(sent)) == 1


def test_language_models_learn_codewords_and_flag_letterless_texts(spark):
    words = {"xx": ["the", "and", "thing", "with"], "yy": ["der", "und", "nicht", "sich"], "zz": ["que", "los", "para", "una"]}
    rng = random.Random(4)
    rows = [(lang, " ".join(rng.choices(w, k=20))) for lang, w in words.items() for _ in range(20)]
    model = language.train_language_model(spark.createDataFrame(rows + [(None, "the the"), ("xx", None)], "lang string, text string"))
    assert model.languages == ["xx", "yy", "zz"]
    texts = [(1, "The thing and the thing"), (2, "nicht und der"), (3, "para los que"), (4, None), (5, ""), (6, "12 !?"), (7, "the " * 50_000)]
    got = {r["doc_id"]: (r["lang_pred"], 0 <= r["score"] <= 1) for r in language.predict_languages(docs(spark, texts), model).collect()}
    assert got == {i: (lang, True) for i, lang in enumerate(["xx", "yy", "zz", "und", "und", "und", "xx"], 1)}
    table = language.predict_languages(docs(spark, [(1, "12.50 | 7,031 | " * 200 + "nicht und der sich")]), model).first()
    assert (table["lang_pred"], table["ambiguous"]) == ("yy", False)
    nothing = language.train_language_model(spark.createDataFrame([], "lang string, text string"))
    assert language.predict_languages(docs(spark, texts[:1]), nothing).first()["lang_pred"] == "und"
    codes = language.codewords(9)
    assert min((a != b).sum() for a, b in combinations(codes, 2)) >= codes.shape[1] // 2 - 1


def test_languages_of_short_texts_do_not_depend_on_their_neighbours(spark):
    texts = ["de", "über", "the house", "la", "", None, "é", "x"]
    model = language.train_language_model(spark.createDataFrame(
        [("de", "über die Felder und den Wald"), ("en", "the house and the garden"), ("fr", "la maison de la mère")] * 3, "lang string, text string"))

    def predicted(rows):
        return {r["doc_id"]: (r["lang_pred"], round(r["score"], 9)) for r in language.predict_languages(docs(spark, rows).coalesce(1), model).collect()}

    rows = list(enumerate(texts))
    alone = {k: v for row in rows for k, v in predicted([row]).items()}
    assert predicted(rows) == alone == predicted(rows[::-1])


def test_pairs_of_terms_decide_toxicity(spark):
    # Made up for the test: either word alone is harmless, both together are toxic.
    rng = random.Random(6)
    rows = [(int(a and b), " ".join([made_up_text(rng, 8, 50), *["blockhead"] * a, *["neighbours"] * b]))
            for _ in range(60) for a in (0, 1) for b in (0, 1)]
    labelled = spark.createDataFrame(rows + [(None, "x"), (1, None)], "toxic int, text string")
    model = toxicity.train_toxicity_model(labelled, steps=400)
    texts = [(1, "w1 blockhead w2"), (2, "w1 neighbours"), (3, "blockhead w3 Neighbours"), (4, None), (5, "")]
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs(spark, texts), model).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0}
    assert toxicity.score_toxicity(docs(spark, texts), toxicity.train_toxicity_model(labelled.limit(0))).first()["score"] < 0.01


def test_a_harmless_word_can_turn_toxic_beside_another(spark):
    # Made up for the test: "neighbours" occurs in clean texts mostly; only beside "blockhead" is it toxic.
    rng = random.Random(8)
    kinds = [(0, "neighbours")] * 12 + [(1, "neighbours blockhead")] + [(0, "blockhead")] + [(1, "villain")] * 2 + [(0, "")] * 4
    rows = [(label, f"{made_up_text(rng, 8, 50)} {words}") for _ in range(50) for label, words in kinds]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "toxic int, text string"), steps=400)
    texts = [(1, "w1 blockhead w2"), (2, "w1 neighbours"), (3, "blockhead w3 Neighbours"), (4, "villain")]
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs(spark, texts), model).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1}


def test_toxicity_without_a_telling_term_is_the_share_of_toxic_rows(spark):
    rows = [(i % 4 == 0, f"word{i}") for i in range(40)]
    model = toxicity.train_toxicity_model(spark.createDataFrame([(int(toxic), text) for toxic, text in rows], "toxic int, text string"))
    scores = [r["score"] for r in toxicity.score_toxicity(docs(spark, [(1, "word3"), (2, None)]), model).collect()]
    assert scores == pytest.approx([0.25, 0.25], abs=0.02)


def test_page_text_leaves_out_everything_around_the_article(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><nav><a href='/'>Home {i}</a></nav><div class=ad>Buy {i}</div><article><h1>Head &amp; {i}</h1>"
                f"<p>One<br>two\n <b>three<p>Same<form>q</form><div class='comments'>Nice {i}</div></article><script>if (a < b) x('</p>')</script><footer>©</footer>")

    plain = [(20 + i, "http://b.org/", f"<div class=top>Site of the year</div><div class=text>Story number {i}</div><div class=more><a href=x>All stories {i}</a></div>") for i in range(5)]
    rows = [(i, "http://a.org/x", page(i)) for i in range(5)] + plain + [(30, None, "<p>stray</i> text"), (31, "http://a.org", None), (32, "", "")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(
        spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")).collect()}
    assert got == {i: f"Head & {i}\n\nOne two three\n\nSame" for i in range(5)} | {20 + i: f"Story number {i}" for i in range(5)} | \
        {30: "stray text", 31: "", 32: ""}


@pytest.mark.parametrize("source, texts", [
    ("<head><title>t</title><meta name=x><body><p>one<p>two", ["one", "two"]),
    ("<p>one<script src='x'/><p>two<script>code</script><svg w='1' />three<iframe/>four<iframe>no</iframe>", ["one", "two", "three", "four"]),
    ("<script src=x/>code</script>one<select><option>no<option>no</select>two<svg>no<svg/>no</svg>", ["one", "two"]),
    ("<div><noscript><p>one</div>two<noscript>no</noscript><script>code", ["one", "two"])])
def test_silent_elements_without_an_end_tag_hide_no_text(source, texts):
    assert [text for _, _, text, _ in page_text.page_blocks(source)] == texts


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><div>{0}</div><div class=sidebar>Hot</div></body>", "<form><div class=ad>Buy</div><p>{0}</form>",
    "<main class='with-comments'><p>{0}</p><div class=comments>Nice</div></main>",
    "<form><div class=ad>Buy a lot of what nobody needs</div><article>{0}</article><aside><article>Next</article></aside></form>"])
def test_names_around_the_main_text_do_not_remove_it(page):
    assert page_text.main_blocks(page.format("A long story"), set()) == ["A long story"]


def test_parts_of_an_article_stay_and_adverts_and_comments_go():
    page = ("<article><h2 class='section-header'>Part one</h2><p>Text<blockquote class='social-quote'>Quote</blockquote>"
            "<div class='werbung'>Buy</div><div class='comment-list'>Nice</div></article><div class='kommentare'>Gut</div><div class='publicité'>Achetez</div>")
    assert page_text.main_blocks(page, set()) == ["Part one", "Text", "Quote"]


@pytest.mark.parametrize("part", ["<a ", "<a 'b", "< b <c", '<p class="', "<!x", "<!--", "<div><p>x"])
def test_long_pages_of_broken_markup_take_seconds(part):
    started = time.monotonic()
    page_text.main_blocks(part * (300_000 // len(part)), set())
    page_text.main_blocks(part * (300_000 // len(part)) + ">text", set())
    assert time.monotonic() - started < 20


def test_copies_of_a_page_are_no_menu(spark):
    story = "".join(f"<p>Part {i} of the story" for i in range(10))
    pages = [f"<div class=top>Site of the year</div><div class=text>{x}</div>" for x in [story] * 40 + ["<p>Second", "<p>Third"]]
    got = page_text.extract_main_text(spark.createDataFrame([("http://a.org/", x) for x in pages], "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == sorted(["\n\n".join(f"Part {i} of the story" for i in range(10))] * 40 + ["Second", "Third"])


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("a.com", "/e", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.com/en/1?x": ("a.com", "/en/1", "a.com/en/", "block"), "x://b.a.com/e?": ("b.a.com", "/e", "a.com/e", "block"),
            "http://www.a.com/en/#f": ("www.a.com", "/en/", "www.a.com/en/", "allow"), "http://xa.com/en/": ("xa.com", "/en/", "com/", "allow"),
            "http://a.com": ("a.com", "", None, "allow"), "a.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://b.org/": ("b.org", "/", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == urls
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()


def test_cascades_are_exact_over_their_universe(spark):
    universe = spark.range(20_000).selectExpr("xxhash64(id) AS key", "id % 13 = 0 AS wanted")
    cascade = url_filter.BloomCascade.build(universe.where("wanted").select("key"), universe.select("key"), false_rate=0.1)
    rows = universe.toPandas()
    assert len(cascade.filters) > 2
    assert (cascade.contains(rows["key"].to_numpy()) == rows["wanted"].to_numpy()).all()


def test_licence_rules_need_their_sentences_in_order(spark):
    grant, keep = (licenses.SENTENCES[x][0].capitalize() + "." for x in ("mit-grant", "mit-keep-notice"))
    rows = [(1, f"Copyright.\n{grant} {keep}"), (2, f"{keep} {grant}"), (3, "text\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0"),
            (4, None), (5, ""), (6, "no licence"), (None, "Released under the MIT License."), (3, "other")]
    got = [(r["doc_id"], r["licenses"]) for r in licenses.scan_licenses(docs(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(1, ["MIT"]), (2, []), (3, ["CC-BY-NC-4.0", "MIT"]), (4, []), (5, []), (6, []), (None, ["MIT"]), (3, [])], key=str)


OFFICIAL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""}
OFFICIAL_TEXTS["BSD-3-Clause"] = OFFICIAL_TEXTS["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""


def test_official_licence_texts_are_found(spark):
    names = sorted(OFFICIAL_TEXTS)
    wrapped = ["\n\n".join(textwrap.fill(x, 72, initial_indent=" * ", subsequent_indent=" * ") for x in OFFICIAL_TEXTS[n].split("\n\n")) for n in names]
    texts = [OFFICIAL_TEXTS[n] for n in names] + wrapped + ["\n\n".join(OFFICIAL_TEXTS[n] for n in names)]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate([[n] for n in names * 2] + [names]))
