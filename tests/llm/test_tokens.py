"""Token operators against the tokenizer libraries' own encoding of whole texts."""

from __future__ import annotations

import io
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from grantlens.llm import packing, piece_spans, subwords, token_records
from grantlens.session import checkpoint_dir


def _library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_packing_places_every_token_once(odd_docs, odd_texts, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    placement, pieces = packing.pack_documents(odd_docs, path)
    rows, ids = placement.collect(), _library_ids(path, odd_texts)
    covered, in_sequence = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == covered[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(_packed(ids[r.doc_id][r.start:r.start + r.length]))
        covered[r.doc_id] += r.length
        in_sequence[r.sequence_id].append((r.offset, r.length, r.doc_id, r.start))
    assert covered == {i: len(one) for i, one in enumerate(ids)}
    whole = {r.sequence_id: packing.unpack_ids(r.ids) for r in packing.sequences(placement, pieces).collect()}
    for number, parts in in_sequence.items():
        at, joined = 0, []
        for offset, length, doc_id, start in sorted(parts):
            assert offset == at
            at += length
            joined += ids[doc_id][start:start + length]
        assert at <= 4096 and whole[number] == tuple(joined)


def _best_fit(counts):
    """Bundles that plain best-fit packing needs, longest tails first."""
    room, bundles = np.zeros(65, int), 0
    for unit in range(64, 0, -1):
        for _ in range(counts[unit]):
            fits = np.flatnonzero(room[unit:])
            left = fits[0] if fits.size else 64 - unit
            room[left + unit] -= bool(fits.size)
            room[left] += 1
            bundles += not fits.size
    return bundles


def test_bundle_plan_uses_every_tail_and_wastes_little():
    counts = np.random.default_rng(3).integers(0, 90, 65)
    counts[[0, 64]] = 0
    segments, bundles = packing.plan_bundles(counts)
    placed, filled = np.zeros(65, int), np.zeros(bundles, int)
    for unit, first, repeats, bundle, _ in segments:
        assert first == placed[unit]
        placed[unit] += repeats
        filled[bundle:bundle + repeats] += unit
    assert (placed == counts).all() and filled.max() <= 64 and bundles <= 1.02 * _best_fit(counts)
    assert packing.plan_bundles(np.zeros(65, int)) == ([], 0)


def test_token_files_round_trip(spark, odd_docs, odd_texts, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    files = token_records.write_token_files(odd_docs, checkpoint_dir(spark), path)
    found = sorted(token_records.read_token_files(files).collect())
    at = 0
    for row, (doc_id, ids) in zip(found, enumerate(_library_ids(path, odd_texts)), strict=True):
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc_id, at, _packed(ids))
        at += len(ids)
    one = max(files.collect(), key=lambda r: r.records)
    last, first = token_records.read_at(one.path, [one.records - 1, 0])
    assert last[0] > first[0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_lists_of_one_word_lines(vocabulary, name):
    lines = "\n".join(f"{w}{'abc'[i % 3]}" for i, w in enumerate(["Apple", "pear,", "fig."] * 2000))
    texts = [lines, "The list: " + lines, lines + "\n\n" + lines + "\n"]
    model = subwords.ChunkEncoder(vocabulary(name))
    assert [model.encode(t) + _packed([2]) for t in texts] == [_packed(ids) for ids in _library_ids(vocabulary(name), texts)]


def test_documents_without_an_id_keep_their_tokens(spark, vocabulary):
    docs = spark.createDataFrame([(5, "one"), (None, "two words"), (0, None), (None, None)], "doc_id long, text string")
    path = vocabulary("byte_bpe_50k.json")
    found = token_records.read_token_files(token_records.write_token_files(docs, checkpoint_dir(spark), path)).collect()
    one, two, none = _library_ids(path, ["one", "two words", None])
    expected = {(None, _packed(two)), (None, _packed(none)), (0, _packed(none)), (5, _packed(one))}
    assert {(r.doc_id, bytes(r.ids)) for r in found} == expected and len(found) == 4
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == [None, None, 0, 5]


def test_damaged_records_are_refused():
    record = token_records.frame(7, np.array([1, 70_000], "<u4"))
    doc_id, ids = token_records.read_record(io.BytesIO(record))
    assert doc_id == 7 and ids.tolist() == [1, 70_000]
    for at in (0, 9, 20, len(record) - 1):  # deliberately corrupted bytes
        bad = record[:at] + bytes([record[at] ^ 1]) + record[at + 1:]
        with pytest.raises(ValueError):
            token_records.read_record(io.BytesIO(bad))
    with pytest.raises(ValueError):
        token_records.read_record(io.BytesIO(record[:-3]))


def test_pieces_match_the_library_and_cover_the_text(odd_docs, odd_texts, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_spans.encode_pieces(odd_docs, path).collect():
        text = odd_texts[row.doc_id] or ""
        assert row.ids == model.encode(text, add_eos=True) and row.decoded == model.decode(row.ids)
        assert row.bounds[0] == 0 and row.bounds[-1] == len(text.encode()) and row.bounds == sorted(row.bounds)
        data = text.encode()
        for piece, start, end in zip(row.ids, row.bounds, row.bounds[1:]):
            if not model.is_byte(piece) and not model.is_control(piece) and start:
                assert data[start:end].decode().replace(" ", "▁") == model.id_to_piece(piece)


def test_character_map_takes_the_longest_prefix():
    # A small trie made for the test: "a" becomes "x", "ab" becomes "yz".
    units = [0] * 512
    def put(node, label, offset, leaf):
        units[node] = label | (offset << 10) | (256 if leaf else 0)
    units[0] = 1 << 10
    a = 1 ^ ord("a")
    put(a, ord("a"), a ^ 256, True)
    units[256] = 0 | 1 << 31
    b = 256 ^ ord("b")
    put(b, ord("b"), b ^ 400, True)
    units[400] = 2 | 1 << 31
    trie = np.array(units, "<u4").tobytes()
    table = piece_spans.CharacterMap(np.array([len(trie)], "<u4").tobytes() + trie + b"x\0yz\0")
    out, source = table.apply("caéab".encode())
    assert out.tobytes().decode() == "cxéyz" and source.tolist() == [0, 1, 2, 2, 4, 4]


def test_empty_table(spark, no_docs, vocabulary):
    assert packing.pack_documents(no_docs, vocabulary("word_bpe_49k.json"))[0].count() == 0
    assert piece_spans.encode_pieces(no_docs, vocabulary("piece_bpe_32k.model")).count() == 0
    files = token_records.write_token_files(no_docs, checkpoint_dir(spark), vocabulary("byte_bpe_50k.json"))
    assert token_records.read_token_files(files).count() == 0
