"""The corpus pipeline from end to end, on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from kirana.llm import bpe


def test_each_stage_takes_out_its_own(spark, scratch_dir):
    # All texts are made up for the test.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, line, copied = prose(20), prose(12), prose(200)
    texts = [f"{prose(60)}. {'you zorgle again' if i % 5 == 0 else 'you friend again'}." for i in range(150)]
    texts += [copied, copied, f"{prose(40)} {item} {prose(40)}", f"{line}\n{prose(30)}", f"{prose(30)}\n{line}", None, "", "one"]
    docs = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, int(i % 5 == 0)) for i in range(150)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not any(i % 5 == 0 for i in got if i < 150) and sum(i < 150 for i in got) == 120
    # The second copy of a line is cut, and of the texts that are then empty one stays.
    assert 150 in got and 152 not in got and not got[151].ids and not {155, 156} & set(got)
    tokenizer = bpe.load_tokenizer(bpe.read_definition(bpe.WORD_TOKENIZER))
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    assert got[153].ids == encode(texts[153]) and got[154].ids == encode(texts[154].split("\n")[0])
    assert got[157].decoded

    nothing = spark.createDataFrame([], tables["documents"][1])
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, nothing, scratch_dir).collect()
