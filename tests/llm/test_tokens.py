from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from synopflow.llm import rans
from synopflow.llm.packing import pack, pack_documents
from synopflow.llm.token_files import parse_file, read_token_files, write_token_files
from synopflow.llm.token_ids import TokenEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def _ids(path: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_cached_encoder_equals_whole_texts(tokenizers, name):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "'", "é", "́", "12", "!", "　", "\xa0", "\x1c", "\x85", "日本", "İ", "Σ", "Å", "ſ",
             "<|endoftext|>", "<|startoftext|>", "<|END", "語" * 60, "😀", "‍", "word", "Word,", " the"]
    encode = TokenEncoder(os.path.join(tokenizers, name), cached_pieces=50)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(3_000)]
    plain = Tokenizer.from_file(os.path.join(tokenizers, name))
    for text, expected in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == expected.ids, repr(text)
    assert encode.encode(None) == b""


@pytest.mark.parametrize("name", FILES)
def test_cache_stays_small_for_texts_without_spaces(tokenizers, name):
    rng = random.Random(4)
    encode = TokenEncoder(os.path.join(tokenizers, name))
    for _ in range(50):
        encode.encode("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(20_000)))
    assert sum(len(piece) + len(ids) for piece, ids in encode.cache.items()) < 10_000


def test_coded_blocks_decode_whole_and_from_checkpoints():
    rng = np.random.default_rng(4)
    for n in (1, 7, 257, 70_000, 600_001):
        integers = np.minimum(rng.zipf(1.4, n), 60_000).astype("<u2")
        table = rans.Table.of(integers)
        block, body = rans.encode(integers, table)
        assert (rans.decode(block, body, table) == integers).all()
        parts = [rans.decode(block, body, table, k) for k in range(len(block["checkpoints"]))]
        assert (np.concatenate(parts) == integers).all()
    with pytest.raises(ValueError):
        rans.decode(block, b"\0" + body[1:], table)


def test_token_files_hold_all_documents_in_order(spark, odd_docs, odd_rows, no_docs, tokenizers, scratch_dir):
    path = os.path.join(tokenizers, FILES[1])
    write_token_files(odd_docs, f"{scratch_dir}/a", path, file_ids=500)
    found = read_token_files(spark, f"{scratch_dir}/a", with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in odd_rows), key=lambda x: -1 if x is None else x)
    assert [r.start for r in found] == (np.cumsum([r.n_tokens for r in found]) - [r.n_tokens for r in found]).tolist()
    expected = defaultdict(set)
    for doc_id, text, _ in odd_rows:
        expected[doc_id].add(np.array([*_ids(path, text), 1], "<u4").tobytes())
    assert all(r.ids in expected[r.doc_id] and r.ids_crc32 == zlib.crc32(r.ids) and r.n_tokens == len(r.ids) // 4 for r in found)
    write_token_files(no_docs, f"{scratch_dir}/b", path)
    assert read_token_files(spark, f"{scratch_dir}/b").count() == 0
    with pytest.raises(ValueError):
        parse_file(b"something else")


@pytest.mark.parametrize("n", [1, 2, 40, 3_000])
def test_packing_places_every_id_once(n):
    lengths = np.random.default_rng(n).integers(1, 64, n)
    places, over = pack(lengths, 64)
    placed = np.zeros(n, int)
    np.add.at(placed, places[:, 0], places[:, 2])
    assert (placed == lengths).all() and over == lengths.sum() % 64


def test_packed_documents_rebuild_from_gapless_sequences(odd_docs, odd_rows, no_docs, tokenizers):
    path = os.path.join(tokenizers, FILES[0])
    pieces = pack_documents(odd_docs, path, window=256, with_ids=True).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end == 256 or end < 256 and end.bit_count() == 1
    repeated = {r[0] for r in odd_rows if sum(x[0] == r[0] for x in odd_rows) > 1}
    for doc_id, text, _ in odd_rows:
        if doc_id not in repeated:
            parts = sorted(documents[doc_id], key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
            assert ids == [*_ids(path, text), 1] and {p.doc_tokens for p in parts} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(_ids(path, t)) + 1 for _, t, _ in odd_rows)
    assert pack_documents(no_docs, path).count() == 0
