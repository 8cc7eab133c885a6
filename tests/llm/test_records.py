"""Token files: exact round trips of whole texts; the texts are made up for the test."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeprobe.llm import records

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = ["", " ", "  a  b ", "a,b, c., d.. e", "tab\t x\n\n y \n", "it's we'll, 12. 3,4 x7,", "  a  b   c", "<|endoftext|> a <|endoftext|>, b", "日本語 テキスト. ½, x²,", "\x1c a \x85 b", "z" * 5000, " ​, ́. é, "]


def test_encoder_equals_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(records, "CACHED_PIECES", 500)
    rng = random.Random(2)
    parts = ["a", "the", "Word", " ", "  ", ",", ".", "\n", "é", "9", "'s", "\t", "\u00a0", "!", "long" * 12, "_%&", "\u01c5", "\x85", "\n"]
    plain = ["one", "Élan", "ça,", "a'", "'t", "b\nc", "\n", "d.\nE", "x\n\ny", "f%%%", "g_", "1st", "ß!?"]
    texts = ODD + [f"{chr(c)} a{chr(c)}b {chr(c)}!" for c in range(1, 0x260)] + [" ".join(rng.choices(plain, k=30)) for _ in range(300)]
    texts += ["".join(rng.choice(parts) for _ in range(60)) for _ in range(800)]
    whole = Tokenizer.from_file(PATH)
    encode = records.Encoder(PATH)
    for text, want in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode(text), "<u2").tolist() == want.ids


def test_round_trip(spark, tmp_path):
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(ODD + ["some words here, and more. " * k for k in range(40)])] + [(200, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    folder = f"file://{tmp_path}/tokens"
    index = records.write_records(docs, folder, PATH)
    whole, start, want = Tokenizer.from_file(PATH), 0, []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, records.read_records(index, folder).collect())) == want
    shuffled = records.read_records(index.where("id % 3 = 0").orderBy("n_tokens"), folder)
    assert sorted(map(tuple, shuffled.collect())) == [w for w in want if w[0] % 3 == 0]


def test_damage_is_noticed(tmp_path):
    (tmp_path / "x").write_bytes(records.frame(b"abcd"))
    with open(tmp_path / "x", "rb") as f:
        assert records.read_frame(f) == b"abcd"
    for at in (0, 9, 13, 17):
        data = bytearray(records.frame(b"abcd"))
        data[at] ^= 1
        (tmp_path / "x").write_bytes(data)
        with open(tmp_path / "x", "rb") as f, pytest.raises(ValueError):
            records.read_frame(f)


def test_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    index = records.write_records(spark.createDataFrame([], "doc_id long, text string"), folder, PATH)
    assert records.read_records(index, folder).count() == 0
