"""Token files: a round trip against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfstats.llm import token_files

SCHEMA = "doc_id long, text string, id int, line string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(4)
    bits = ["the", "The", "don't", "'s", "x1y22", "#", "##", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c",
            "\x85", " ", " ", "　", "ünï", "日本語", "🙂", "é", "1,234.5", "\x00", "_", "²"]
    texts = ["".join(rng.choice(bits) + rng.choice(["", " ", ""]) for _ in range(rng.randint(0, 60)))
             for _ in range(400)]
    return [*texts, None, "", " ", "a" * 9000, "word " * 9000]


def test_round_trip(spark, tmp_path):
    texts = odd_texts()
    ids = random.Random(1).sample(range(-50, 10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in zip(ids, texts, strict=True)], SCHEMA)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs.repartition(4), MODEL, path, file_bytes=20_000)
    tokenizer = Tokenizer.from_file(MODEL)
    want, start = {}, 0
    for i, t in sorted(zip(ids, texts, strict=True)):
        own = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(own), zlib.crc32(np.array(own, dtype="<u4")), own)
        start += len(own)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32)
           for r in token_files.read_token_files(spark, path).collect()}
    assert got == {i: w[:3] for i, w in want.items()}
    mapped = [token_files.TokenFile(str(p)) for p in sorted(Path(path).glob("part-*"))]
    assert len(mapped) > 3
    whole = token_files.TokenFile(next(Path(path).glob("part-*")).read_bytes())
    assert any(whole.tokens.tolist() == m.tokens.tolist() for m in mapped)
    assert [(i, f[k].tolist()) for f in mapped for k, i in enumerate(f.doc_ids.tolist())] \
        == [(i, w[3]) for i, w in want.items()]


@pytest.mark.parametrize("rows", [[], [(None, None, 0, ""), (None, "a", 0, ""), (3, "b", 0, ""), (3, "b", 0, "")]])
def test_empty_and_repeated(spark, rows):
    index = token_files.token_index(spark, spark.createDataFrame(rows, SCHEMA), MODEL).collect()
    assert sorted((r.doc_id for r in index), key=str) == sorted((r[0] for r in rows), key=str)


def test_files_stand_by_their_ids(spark):
    sizes = spark.createDataFrame([("part-99999", 5, 10), ("part-100000", 8, 20), ("part-00001", 1, 3)],
                                  "file string, first long, tokens long")
    assert {r.file: r.base for r in token_files.file_bases(sizes).collect()} == {
        "part-00001": 0, "part-99999": 3, "part-100000": 13}
