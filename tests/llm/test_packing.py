import collections
import os

import numpy as np
import pytest

from reelstats.llm.packing import byte_encoder, pack_documents, spread

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_put_every_document_together_again(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = pack_documents(odd_docs, VOCABULARY, capacity=256, batch_windows=4).collect()
    truth = collections.Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]))
                                for r in odd_docs.collect() if r.doc_id != 7)
    found = collections.defaultdict(dict)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        if r.doc_id != 7:
            found[r.doc_id][r.start] = r
    whole = collections.Counter()
    for key, pieces in found.items():
        ids = []
        for start in sorted(pieces):
            assert start == len(ids)
            ids += np.frombuffer(pieces[start].ids, "<u4").tolist()
        assert pieces[0].doc_tokens == len(ids)
        whole[key, tuple(ids)] += 1
    assert whole == truth
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(no_docs, VOCABULARY).count() == 0


@pytest.mark.parametrize("text", ["<|endoftext|>", "one<|endoftext|>two", "one  <|endoftext|>  two \n",
                                  "<|endoftext|><|endoftext|> <|endoftext", "a <|endoftext|> b"])
def test_added_tokens_in_a_text_keep_their_id(text):
    from tokenizers import Tokenizer

    with open(VOCABULARY, encoding="utf-8") as file:
        ids = byte_encoder(file.read())(text)
    assert ids == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_differencing_fills_windows_evenly(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 2048, 300).tolist()
    windows = spread(sizes, 2048)
    assert sorted(k for w in windows for k in w) == list(range(300))
    sums = [sum(sizes[k] for k in w) for w in windows]
    assert max(sums) <= 2048 and len(windows) <= 1.05 * sum(sizes) / 2048 + 1
    assert spread([], 8) == [] and spread([8], 8) == [[0]] and len(spread([5, 5, 5], 8)) == 3


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \n"])
def test_very_long_white_space(space):
    from tokenizers import Tokenizer

    with open(VOCABULARY, encoding="utf-8") as file:
        encode = byte_encoder(file.read())
    text = "x" + space * (2_000_000 // len(space)) + "y  z"
    assert encode(text) == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
