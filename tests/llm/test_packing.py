import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rebill.llm.packing import best_configuration, cut_documents, pack_pieces, plan_sequences, text_encoder

SIZE = 64


def assert_gapless(rows, size):
    """No two pieces of a sequence overlap, and none leaves a gap."""
    end = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == end.get(row.sequence_id, 0)
        end[row.sequence_id] = row.offset + row.length
    assert max(end.values(), default=0) <= size
    return len(end)


def test_best_configuration_equals_all_combinations():
    rng = np.random.default_rng(3)
    for _ in range(20):
        prices = np.append(0, rng.integers(0, 9, 12)).astype(float)
        best = np.zeros(13)
        for room in range(1, 13):
            best[room] = max(prices[n] + best[room - n] for n in range(1, room + 1))
        found = best_configuration(prices)
        assert sum(n * copies for n, copies in found) <= 12
        assert sum(prices[n] * copies for n, copies in found) == best[12]


@pytest.mark.parametrize("low, high, pieces, most", [(1, 64, 3000, 1.02), (16, 30, 3000, 1.05), (33, 64, 500, 2.0), (64, 64, 9, 1.0)])
def test_plan_has_one_place_for_each_piece_in_few_sequences(low, high, pieces, most):
    counts = np.bincount(np.random.default_rng(5).integers(low, high + 1, pieces), minlength=SIZE + 1)
    plan, placed = plan_sequences(counts), np.zeros(SIZE + 1, int)
    for configuration, uses in plan:
        assert sum(n * copies for n, copies in configuration) <= SIZE
        for n, copies in configuration:
            placed[n] += copies * uses
    assert (placed == counts).all()
    assert sum(group.uses for group in plan) <= most * np.ceil(np.arange(SIZE + 1) @ counts / SIZE)


def test_plan_size_does_not_grow_with_the_number_of_pieces():
    counts = np.bincount(np.random.default_rng(6).integers(1, 65, 2000), minlength=SIZE + 1)
    assert len(plan_sequences(counts * 10**6)) < 2 * len(plan_sequences(counts * 100))


def test_documents_are_whole_in_their_pieces(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    packed = pack_pieces(cut_documents(docs, path, SIZE, 0), SIZE).collect()
    assert_gapless(packed, SIZE)
    found = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(found.get(row.doc_id, b"")) // 4 and row.length == len(row.ids) // 4
        assert row.piece == 0 or row.length == SIZE
        found[row.doc_id] = found.get(row.doc_id, b"") + row.ids
    library = Tokenizer.from_file(path)
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(found[row.doc_id], "<u4").tolist() == ids


def test_pieces_keep_their_columns_and_need_a_length(spark, no_docs, tokenizers_dir):
    pieces = spark.range(50).select((F.col("id") % 7 + 1).alias("length"), F.lit("own").alias("offset"), F.lit("kept").alias("place"), F.lit(None).cast("long").alias("doc_id"))
    packed = pack_pieces(pieces.unionAll(pieces), 8)
    assert packed.columns == ["length", "place", "doc_id", "sequence_id", "offset"]
    assert packed.where("place = 'kept'").count() == 100
    assert assert_gapless(packed.collect(), 8) <= 52
    assert pack_pieces(cut_documents(no_docs, f"{tokenizers_dir}/byte_bpe_50k.json", 8, 0), 8).count() == 0
    for wrong in (None, 0, 9):
        with pytest.raises(ValueError):
            pack_pieces(spark.createDataFrame([(3,), (wrong,)], "length long"), 8)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer_file(tokenizers_dir, name):
    library, encode = Tokenizer.from_file(f"{tokenizers_dir}/{name}"), text_encoder(f"{tokenizers_dir}/{name}")
    library.no_truncation()
    signs = "".join(chr(c) + "a "[c % 2] for c in range(0x1C80))
    for text in ["", signs, " <|endoftext|>a<|endoftext|>", "we'll  say 'Tis 12 \r\n\n", " " * 1_100_000 + "end"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
