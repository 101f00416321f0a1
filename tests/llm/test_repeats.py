"""Operators on repeated text, each against a plain version over small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from kirana.llm import line_dedup, simhash, substring_dedup
from kirana.llm.common import staged
from kirana.llm.components import connected_components


def texts(seed: int = 5) -> list[str | None]:
    """Random sentences with copies, near copies, shared passages, shared lines and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage, lines = line(70), [line(5) for _ in range(6)]
    out = ["\n".join(line(rng.randint(1, 30)) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    out += [out[3]] * 6 + [out[4] + " more", f"{line(9)} {passage}\n{line(4)}", f"{passage} {line(60)}", passage[3:]]
    out += ["\n".join([line(3), *lines[k:k + 3], "", line(4)]) for k in range(4)]
    return out + [None, "", " \n ", "one", "one two", "x " * 200, "x " * 200]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, i, "clash") for i, t in enumerate(rows)], "doc_id long, text string, simhash long, first string")


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (5, 4)]
    got = {(r.node, r.component) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}
    assert not connected_components(spark.createDataFrame([], "a long, b long")).collect()


def test_simhash_groups_match_all_pairs(spark):
    rows = texts()

    def plain(text):
        words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        shingles = [b" ".join(words[i:i + 3]).lower() for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    got = simhash.group_near_duplicates(frame(spark, rows)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", group[i]) for i in range(len(rows))}
    kept = simhash.keep_one_of_each(frame(spark, rows).unionByName(frame(spark, rows[:3])))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_near_pairs_have_no_gap_at_any_bit(spark):
    rng = random.Random(1)
    signed = lambda x: x - (x >> 63 << 64)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {signed(b ^ sum(1 << k for k in rng.sample(range(64), n))) for b in base for n in (0, 1, 1, 2, 3)}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "simhash long")).distinct().collect()
    assert {(r.a, r.b) for r in got} == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}


def test_near_pairs_are_not_gathered_for_a_broadcast(spark, capsys):
    prints = staged(spark.range(1000).select(F.xxhash64("id").alias("simhash")), "test-prints")
    simhash.near_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_later_copies_of_line_runs_go(spark):
    rows = texts()
    for least in (1, 2, 3):
        seen, expected = set(), {}
        for i, text in enumerate(rows):
            parts = re.split(r"\n(?=[^\n]*[^ \t-\r])", text or "")
            keys = [p.rstrip(" \t\n\v\f\r") for p in parts]
            gone = set()
            for k in range(len(keys) - least + 1):
                run = tuple(keys[k:k + least])
                if all(run):
                    gone |= set(range(k, k + least)) if run in seen else set()
                    seen.add(run)
            expected[i] = (text if not gone else "\n".join(p for k, p in enumerate(parts) if k not in gone), len(gone))
        got = line_dedup.drop_repeated_lines(frame(spark, rows), least)
        assert {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()} == expected
        assert got.columns == ["doc_id", "text", "simhash", "first", "n_removed_lines"]


def test_a_long_line_goes_without_repeated_neighbours(spark):
    # Made-up lines; the last has no spaces between its words.
    long, short, unspaced = "five words make a line", "All rights reserved.", "字" * 40
    rows = [f"a\n{long}\nb\n{short}", f"c\n{long} \n\nd\n{short}\ne", long, short, unspaced, f"f\n{unspaced}", f"{short}\n{long}", f"{short}\n{long}"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == dict(enumerate([rows[0], f"c\nd\n{short}\ne", "", short, unspaced, "f", short, ""]))


def test_passages_of_earlier_documents_go(spark):
    rows = texts()
    seen, expected = set(), {}
    for i, text in enumerate(rows):
        words = (text or "").encode().split()
        windows = [tuple(words[p:p + 50]) for p in range(len(words) - 49)]
        gone = {p + k for p, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = substring_dedup.drop_repeated_passages(frame(spark, rows), digest=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert not substring_dedup.drop_repeated_passages(frame(spark, rows).limit(0)).collect()


def test_rows_that_share_a_doc_id_keep_their_own_results(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, words[:60]), (2, ["x", *words[:60], "y"]), (2, words[:10]), (2, words[50:]), (2, words[50:]), (3, words[55:]), (None, words), (4, None)]
    docs = spark.createDataFrame([(i, w and " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in substring_dedup.drop_repeated_passages(docs).collect())
    assert got == sorted([("1", 60, 0), ("2", 62, 60), ("2", 10, 0), ("2", 70, 0), ("2", 70, 0), ("3", 65, 65), ("None", 120, 0), ("4", 0, 0)])
    # The same for lines; made-up text.
    docs = spark.createDataFrame([(1, "a b c d e\nf"), (2, "x\na b c d e"), (2, "only one"), (2, "f\nx")], "doc_id long, text string")
    assert {r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {"a b c d e\nf", "x", "only one", "f\nx"}
