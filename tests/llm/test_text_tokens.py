import os
import zlib
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from slipcast.llm import byte_bpe, queries, token_files
from tests.llm.made_up import documents, odd_texts, prose


def library_coder():
    with open(queries.tokenizer_path(queries.BYTE_RANKS), "rb") as f:
        return byte_bpe.encoding(f.read())


def test_tree_encoding_equals_the_library_for_any_leaf_size():
    coder = library_coder()
    texts = [t for t in odd_texts() if t] + ["don't  stop \n\n now   ", "a" * 300 + "   " * 50 + "b" * 200, "\x1c \x1fx\x85 y'll'll", "   "]
    for text in (t[:3000] for t in texts):
        for leaf in (1, 7, 50, 500):
            ids = byte_bpe.encode(coder, text, leaf)
            assert ids == coder.encode_ordinary(text), (text[:40], leaf)
            assert byte_bpe.decode(coder, ids, leaf) == text.encode()


def test_byte_token_report_round_trip(spark, scratch):
    documents(spark, odd_texts()).write.parquet(f"{scratch}/documents.parquet")
    coder: tiktoken.Encoding = library_coder()
    rows = {r.doc_id: r for r in queries.byte_token_report(spark, scratch).collect()}
    assert len(rows) == len(odd_texts())
    for i, text in enumerate(odd_texts()):
        ids = coder.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_token_files_hold_the_library_ids_in_document_order(spark, scratch):
    texts = [(100 - i, t) for i, t in enumerate([*odd_texts(), "Stop!, go., and_, (so). <|endoftext|> ΣΑΣ İ é", "It's 3.5, isn't it?\r\nNo.\t", "A <|ENDOFTEXT|> b<|EndOfText|>, c <|endoftext|> D. <|StartOfText|>"])]
    documents(spark, texts).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    plain = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    rows = {r.doc_id: r for r in queries.token_file_index(spark, scratch).collect()}
    start = 0
    for i, text in sorted(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_grammar_expands_whole_documents_and_ranges():
    random = np.random.default_rng(0)
    docs = [random.choice(9, n, p=[0.4, 0.2, 0.1, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03]).astype(np.uint32) for n in (0, 1, 2, 500, 3000, 0, 40)] + [np.zeros(777, np.uint32)]
    g = token_files.repair(np.concatenate(docs), np.cumsum([0, *map(len, docs)]), 9, rounds=6)
    assert len(g.rules) and len(g.symbols) < sum(map(len, docs)) / 2
    assert token_files.document_lengths(g).tolist() == [len(d) for d in docs]
    for i, d in enumerate(docs):
        assert token_files.expand(g, i, i + 1).tolist() == d.tolist()
        for a, b in ((0, len(d)), (len(d) // 3, len(d) // 2), (len(d) - 1, len(d))):
            if 0 <= a < b:
                assert token_files.token_range(g, i, a, b).tolist() == d[a:b].tolist()


def test_pairs_are_replaced_until_none_is_frequent():
    copy = np.random.default_rng(1).permutation(900).astype(np.uint32)
    docs = [copy] * 400 + [np.arange(50, dtype=np.uint32)]
    g = token_files.repair(np.concatenate(docs), np.cumsum([0, *map(len, docs)]), 900)
    inside = [pair for a, b in zip(g.starts, g.starts[1:], strict=False) for pair in pairwise(g.symbols[a:b].tolist())]
    assert max(Counter(inside).values()) < token_files.MIN_PLACES
    assert len(g.symbols) == 400 + 50 and g.lengths.max() == 900
    assert token_files.expand(g, 0, len(docs)).tolist() == np.concatenate(docs).tolist()


def test_empty_tables(spark):
    none = documents(spark, [])
    path = queries.tokenizer_path(queries.BYTE_RANKS)
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none, path), path).count() == 0


def test_tokenizer_folder_comes_from_the_environment():
    assert queries.tokenizer_path("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
    assert prose(1, 3) == prose(1, 3)
