"""Token counts, filter orders and collocations, each against a plain version on small odd rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from kirana.llm import bpe, filter_audit, phrases, token_counts

# All texts are made up for the tests.
PROSE = "The cat sat on the mat, and the dog lay by the door. It was New York: new york, New  York!"
ODD = [None, "", " ", "\n\n", "a", "two  spaces", " lead", "trail ", "tab\tnew\nline \n x", "no break  　wide",
       "É é ́x İ Σ ΑΣ", "x<|endoftext|>y <|endoftext|>", "Don't 's 12,5 ###", "👍🏽 ok ՘ ֋", "word " * 3000, PROSE, PROSE]


def test_tokens_are_those_of_the_tokenizer(spark):
    definition = bpe.read_definition(token_counts.TOKENIZER)
    tokenizer = bpe.load_tokenizer(definition)
    docs = spark.createDataFrame([*((i, t, "clash") for i, t in enumerate(ODD)), (None, "a", "clash"), (4, "a", "clash")],
                                 "doc_id long, text string, n_tokens string")
    got = Counter(tuple(r) for r in token_counts.with_token_counts(docs, definition, limit=2).collect())
    want = Counter()
    for i, text in [*enumerate(ODD), (None, "a"), (4, "a")]:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[i, len((text or "").encode()), n, n > 2] += 1
    assert got == want
    assert not token_counts.with_token_counts(docs.limit(0), definition).collect()


def test_settled_characters_are_cut_like_the_tokenizer_does():
    cut = bpe.load_tokenizer(bpe.read_definition(token_counts.TOKENIZER)).pre_tokenizer.pre_tokenize_str
    for code in range(0x110000):
        if not 0xD800 <= code < 0xE000 and not token_counts.UNSETTLED.match(chr(code)):
            text = "a{0}1{0}! {0}  {0}".format(chr(code))
            assert [span for _, span in cut(text)] == [m.span() for m in token_counts.PRE_TOKENS.finditer(text)], hex(code)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(bpe.read_definition(bpe.WORD_TOKENIZER), frozenset())


def test_every_edge_has_its_orders():
    for before, added, orders in filter_audit.lattice_edges(4):
        through = [o for o in permutations((1, 2, 4, 8)) if sum(o[: o.index(added)]) == before]
        assert len(through) == orders


def test_steps_match_filters_applied_one_by_one(spark):
    long = " ".join(f"word{i}" for i in range(250))
    rows = [(1, long, "x"), (2, long, None), (3, long.upper(), "x"), (4, "same " * 300, "x"), (5, "a # b", "y"), (6, None, "y"),
            (7, "", "y"), (7, "", "y"), (None, long, "y"), (8, long + " $", "x"), (9, "same " * 300, "x"), (10, "AB", "x")]
    marks = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, 1), (5, 1, 0), (5, 0, 0), (None, 1, 1), (9, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, toxic string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_interactions(docs, labels).collect()}

    def failed(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = [i for i, t, _ in rows if (t or "") == text and i is not None and (doc_id is None or i < doc_id)]
        return "".join(f for f, bad in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), earlier]) if bad)

    want = {}
    removals = Counter()
    for part in ("", "x", "y"):
        own = [(i, failed(i, t)) for i, t, s in rows if (s or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [(i, x) for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                lost = [sum(any(m[0] == i is not None and m[column] == 1 for m in marks) for i, _ in gone) for column in (1, 2)]
                want[part, "".join(order), step] = [len(left), len(gone), sum(f in x for _, x in own) - len(gone), sum(x == f for _, x in own), *lost]
                removals[part, f] += len(gone)
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert not filter_audit.filter_interactions(docs.limit(0), labels).collect()


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", k, " ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return counts


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_no_frequent_phrase_is_missed_whenever_it_shows_up(spark, shards):
    # Phrases that come late, in one language only, or in few documents.
    rows = [(("en", "de", None)[i % 3], t) for i, t in enumerate(ODD)]
    rows += [("en", f"{PROSE} again{i % 7} and again{i % 5} then") for i in range(40)] + [("de", "late one here\tlate one here.here") for _ in range(6)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string")
    found, totals = phrases.frequent_phrases(docs, least_count=5, shards=shards)
    counts = plain_counts(rows)
    assert {(r.lang, r.words, r.phrase): r.n for r in found.collect()} == {k: n for k, n in counts.items() if n >= 5}
    assert {r.lang: r.n for r in totals.collect()} == {
        lang: sum(n for (of, k, _), n in counts.items() if of == lang and k == 1) for lang in ("en", "de", "und")}


def test_collocations_are_scored_cut_and_dropped(spark):
    big = 4_000_000_000
    known = [("en", 1, "new", big), ("en", 1, "york", big), ("en", 2, "new york", big), ("en", 1, "a", 90), ("en", 1, "b", 30), ("en", 1, "c", 20),
             ("en", 2, "a b", 30), ("en", 2, "b c", 16), ("en", 3, "a b c", 15), ("de", 1, "x", 10)]
    found = phrases.rank_collocations(spark.createDataFrame(known, "lang string, words int, phrase string, n long"),
                                      spark.createDataFrame([("en", 9 * big), ("de", 10)], "lang string, n long"), top=3)
    got = [tuple(r) for r in found.orderBy("lang", "rank").collect()]
    # "b c" stands in "a b c" nearly always, and "a b" half of the time: exactly enough to go.
    assert got == [("en", 1, "new york", big, big, big, 9 * big, 1_000_000), ("en", 2, "a b c", 15, 90, 16, 9 * big, 156_250)]


@pytest.mark.parametrize("name", [bpe.WORD_TOKENIZER, token_counts.TOKENIZER])
def test_words_are_merged_once_whatever_surrounds_them(name, monkeypatch):
    encoder = bpe.PartEncoder(bpe.read_definition(name))
    merged, merge = [], encoder.merger._merge_words
    monkeypatch.setattr(encoder.merger, "_merge_words", lambda words: merged.extend(words) or merge(words))
    texts = [*ODD, "a ouha b", "a ouha, b", "a (ouha) b", "a ouha.\nOuha b", "a \n b c", "\n"]
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for text in texts for ids in encoder.encode([text])]
        assert got == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert b"ouha" in {w.strip() for w in merged} and len(merged) == len({*merged})


def test_scanning_takes_little_memory():
    texts = [b" ".join(b"w%d" % (i * j % 9973) for j in range(400)) for i in range(2000)]
    scanner = phrases.PhraseScanner(np.zeros(1 << phrases.SLOT_BITS, np.uint8), 1)
    tracemalloc.start()
    counts = {len(p[0].as_py().split()): int(n.sum()) for _, p, n in scanner.counts(texts, "en")}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == {1: 800_000, 2: 798_000, 3: 796_000}
    assert peak < 40 * sum(map(len, texts))


def test_no_documents_have_no_collocations(spark):
    assert not phrases.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect()
