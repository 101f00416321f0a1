"""Operators on single documents, each against a plain version of its rule or an exact round trip."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kirana.llm import bpe, decontaminate, lexicon, line_dedup, quality, records, simhash, suffix_model, toxicity, urls
from kirana.llm.common import WordHasher

# All texts are made up for the tests.
PROSE = "The cat sat on the mat and the dog lay by the door, which is what they do every day of the week."
ODD = [None, "", " ", "\n\n", "a", "two  spaces", " lead", "trail ", "tab\tnew\nline \n x", "no break 　wide",
       "É é ́x İ Σ ΑΣ", "x<|endoftext|>y <|endoftext|>", "Don't 's 12,5 ###", "👍🏽 ok", "word " * 3000, PROSE, PROSE]


def frame(spark, texts, **more):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_measures_match_plain_counts(spark):
    texts = [*ODD, "a b c d e x a b c d e f", "same line here\nother\nsame line here\n \nother", "# * % | words"]
    got = rows(quality.judge_texts(frame(spark, texts)))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text[:40]
    assert got[15].kept and not got[0].kept and got[14].base_failed


@pytest.mark.parametrize("name", [bpe.WORD_TOKENIZER, records.BYTE_TOKENIZER])
def test_parts_encode_like_the_whole_text(name):
    definition = bpe.read_definition(name)
    tokenizer = bpe.load_tokenizer(definition)
    for text, ids in zip(ODD, bpe.PartEncoder(definition).encode(ODD)):
        assert tokenizer.encode(text or "", add_special_tokens=False).ids == np.frombuffer(ids, "<u4").tolist(), text


def test_encoding_decodes_to_the_tokenizers_text(spark):
    definition = bpe.read_definition(bpe.WORD_TOKENIZER)
    tokenizer = bpe.load_tokenizer(definition)
    for i, r in rows(bpe.encode_texts(frame(spark, ODD), definition)).items():
        assert r.ids == tokenizer.encode(ODD[i] or "", add_special_tokens=False).ids
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)
    assert not bpe.encode_texts(frame(spark, ODD).limit(0), definition).collect()


def test_lexicon_finds_its_words_only():
    words = {w.encode(): [len(w), 7] for w in ("in", "inn", "king", "ring", "rings", "é")}
    found = lexicon.Lexicon(lexicon.compile_lexicon(words)).find([*words, b"i", b"innn", b"", b"x"])
    assert [None if x is None else x.tolist() for x in found] == [*words.values(), None, None, None, None]


def test_records_round_trip_in_order(spark):
    docs = frame(spark, ODD).repartition(3)
    tokenizer = bpe.load_tokenizer(bpe.read_definition(records.BYTE_TOKENIZER))
    files = records.write_records(docs, bpe.read_definition(records.BYTE_TOKENIZER), records.work_dir(spark, "records-test"))
    start = 0
    for i, r in sorted(rows(records.read_records(spark, files)).items()):
        ids = [*tokenizer.encode(ODD[i] or "", add_special_tokens=False).ids, records.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_shuffled_records_are_all_there_in_another_order(spark):
    definition = bpe.read_definition(records.BYTE_TOKENIZER)
    tokenizer = bpe.load_tokenizer(definition)
    docs = frame(spark, ODD).unionByName(frame(spark, ["no number"]).withColumn("doc_id", suffix_model.F.lit(None).cast("long")))
    files = records.write_records(docs, definition, records.work_dir(spark, "records-test"))
    ids = lambda text: tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, records.END_ID])
    orders = [[(r.doc_id, tuple(r.ids)) for r in records.shuffled_records(spark, files, seed).collect()] for seed in (1, 1, 2)]
    assert Counter(orders[0]) == Counter([*((i, ids(t)) for i, t in enumerate(ODD)), (None, ids("no number"))])
    assert orders[0] == orders[1] != orders[2] and Counter(orders[0]) == Counter(orders[2])
    assert not records.shuffled_records(spark, []).collect()


def test_damaged_record_is_noticed():
    import io
    data = bytearray(b"\2" + records.framed(5, np.array([1, 2, 3], "<u2")))
    assert [(d, ids.tolist()) for d, ids in records.records_in(io.BytesIO(data))] == [(5, [1, 2, 3])]
    data[-6] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(records.records_in(io.BytesIO(data)))


def test_baseline_and_unseen_words(spark):
    train, new = ["the cat the dog", "The cat", None], ["the zebra"]
    got = rows(suffix_model.score_texts(frame(spark, train + new), suffix_model.F.col("doc_id") < 3))
    counts = Counter({"the": 3, "cat": 2, "dog": 1, "": 3})
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(train + new):
        words = [*(text or "").lower().split(), ""]
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert got[i].n_known == sum(counts[w] > 0 for w in words) and got[i].train_tokens == n
    assert got[3].held_out and got[3].score > got[3].base_score


def test_suffix_tree_gives_distributions(spark):
    words = spark.createDataFrame([(b"there", 900), (b"the", 5000), (b"in", 3000), (b"\0x", 1), (b"", 100)], "word binary, n long")
    tree = suffix_model.grow(suffix_model.count_contexts(words))
    assert np.allclose((10.0 ** tree.log10.astype(float)).sum(1), 1, atol=1e-5)
    assert tree.score([b"the"])[0] > tree.score([b"eht"])[0]


def test_toxicity_learns_terms_and_framing(spark):
    # Invented insult "zorgle" and clean filler; every fourth text is abusive.
    texts = [f"{PROSE} number{i} {'you zorgle again' if i % 4 == 0 else 'you friend again'}." for i in range(200)]
    sample = spark.createDataFrame([(int(i % 4 == 0), t) for i, t in enumerate(texts)], "toxic int, text string")
    grammar = toxicity.Grammar(toxicity.fit(sample))
    assert grammar.score("Such a ZORGLE you are!") > 0.5 > grammar.score("Such a friend you are.")
    assert grammar.score("You said zorgle.") < grammar.score("What a zorgle you are.")
    # Aimed at nobody, one such word doesn't condemn a long clean text, also not with a person in the next clause.
    assert grammar.score(f"{PROSE} " * 50 + "The word zorgle is old. You know it.") < 0.5
    assert grammar.score("I will kill you.") > 0.5 > grammar.score("I kill time. You too.")
    assert 0 <= grammar.score(None) < 0.5 and 0 <= grammar.score("") < 0.5
    scored = toxicity.with_toxicity(frame(spark, ODD), grammar.model)
    assert scored.columns == ["doc_id", "text", "n_words", "toxicity"] and scored.count() == len(ODD)


def test_benchmark_items_in_long_and_edited_texts(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    texts = ["filler words go on " * 4000 + item.upper() + " tail", item.replace("fifteen", "changed"),
             item[: len(item) // 2], None, "", item.replace(" ", ", ")]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item), (4, "...")], "item_id long, text string")
    found = decontaminate.find_items(frame(spark, texts), items).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(0, 1): 2, (1, 1): 2, (5, 1): 2}
    kept = decontaminate.drop_contaminated(frame(spark, texts), items)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4} and kept.columns == ["doc_id", "text", "n_words"]
    assert not decontaminate.find_items(frame(spark, texts), items.limit(0)).collect()


def test_found_items_equal_comparing_every_pair(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    items = [rng.choices(words, k=rng.choice([5, 6, 9, 15, 40, 200])) for _ in range(40)]
    texts = []
    for k in range(120):  # an item with a few of its words changed or cut off, inside other words
        item = list(items[k % len(items)])
        for _ in range(rng.randint(0, 3)):
            item[rng.randrange(len(item))] = "changed"
        texts.append(" ".join([*rng.choices(words, k=rng.randint(0, 300)), *item[rng.randint(0, 2):], *rng.choices(words, k=rng.randint(0, 50))]))
    shingles = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    want = {}
    for d, text in enumerate(texts):
        there = shingles(text.split())
        for i, item in enumerate(items):
            share = len(shingles(item) & there) / len(shingles(item))
            if share >= 0.8:
                want[d, i] = pytest.approx(share)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    found = decontaminate.find_items(frame(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == want and 30 < len(want) < len(texts) + 10


def test_short_items_and_items_named_by_text(spark):
    items = {"a": "Two words", "b": "one", "c": "exactly five words are here", "d": ""}
    texts = ["it has TWO, words", "words two", "one", "exactly five words are here now one", "exactly five words are there", None]
    want = {(i, k) for i, text in enumerate(texts) for k, item in items.items()
            if item and f" {item.lower()} " in " " + re.sub(r"\W+", " ", (text or "").lower()) + " "}
    found = decontaminate.find_items(frame(spark, texts), spark.createDataFrame([*items.items()], "item_id string, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) == 4


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        ("https://a.example.net/en/1?x", None, "example.net/en/", "allow"), ("http://B.net/x", None, "net/", "block"),
        ("http://b.net", None, None, "allow"), ("https://mirror.example.com/p", link.format("http://b.net/x"), None, "block"),
        ("http://x.org/fr/1", link.format("http://b.net/x"), "org/fr/", "allow"), (None, None, None, "allow"), ("nohost", "", None, "allow"),
        ("https://shop.example.com/de/1#t", None, "example.com/de/", "block"), ("https://notexample.com/de/", None, None, "allow")]
    df = spark.createDataFrame([(i, u, h) for i, (u, h, _, _) in enumerate(pages)], "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    got = {r.page_id: r for r in urls.judge_urls(df.where("page_id <> 4"), rules).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {i: p[2:] for i, p in enumerate(pages) if i != 4}
    assert (got[1].host, got[1].path, got[2].path, got[6].host) == ("b.net", "/x", "", "")
    # An allowed alias speaks for those without a rule, not against a rule of their own.
    both = {r.page_id: r.verdict for r in urls.judge_urls(df, rules).collect()}
    assert (both[1], both[3], both[4]) == ("block", "allow", "allow")


def test_blocks_reach_pages_by_links_only(spark):
    link = '<a href="http://b.net/x"></a><LINK rel=canonical href="{}">'
    links = {  # page: (what it names as canonical, where that leads)
        "http://b.net/x": (None, None), "https://forum.com/view?t=1": ("http://B.net/x#top", "b.net/x"), "https://forum.com/view?t=2": (None, None),
        "http://a.com/1/2": ("../3", "a.com/3"), "http://a.com/3": ("//forum.com/view?t=1", "forum.com/view?t=1"), "http://a.com/4": ("?q=/..", "a.com/4?q=/.."),
        "http://a.com/4?q=/..": ("/3", "a.com/3"), "http://a.com": ("./5/./6", "a.com/5/6"), "http://a.com/5/6": (None, None),
        "http://m.com/": (None, None), "http://www.com/": ("mailto:x@b.net", None), "http://c.com/": ("https://b.net/x?y", "b.net/x?y")}
    address = {u: re.sub("#.*", "", u.split("://")[1].lower()) for u in links}
    address["http://a.com"] = "a.com/"
    group = {a: a for a in [*address.values(), *(to for _, to in links.values() if to)]}
    for _ in links:
        for u, (_, to) in links.items():
            if to:
                group[address[u]] = group[to] = min(group[address[u]], group[to])
    pages = spark.createDataFrame([(i, u, named and link.format(named)) for i, (u, (named, _)) in enumerate(links.items())], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, spark.createDataFrame([("b.net", "/", "block")], "host string, path string, verdict string")).collect()}
    # The page behind "b.net/x?y" was never crawled, so no rule was applied to it.
    want = {i: "block" if any(group[address[u]] == group[address[v]] for v in links if address[v].startswith("b.net/")) else "allow" for i, u in enumerate(links)}
    assert got == want and {"block", "allow"} <= set(want.values())


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, ODD).limit(0)
    definition = bpe.read_definition(records.BYTE_TOKENIZER)
    files = records.write_records(none, definition, records.work_dir(spark, "records-test"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    for result in (quality.judge_texts(none), urls.judge_urls(pages, rules), line_dedup.drop_repeated_lines(none),
                   suffix_model.score_texts(none, suffix_model.F.col("doc_id") < 3), simhash.group_near_duplicates(none),
                   records.read_records(spark, files), records.shuffled_records(spark, files)):
        assert not result.collect() and result.columns


def test_word_hashes_tell_words_apart():
    hashes, counts = WordHasher(fold_case=True)([b"The cat", b"", b" the  CAT dog "])
    assert counts.tolist() == [2, 0, 3] and hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3
