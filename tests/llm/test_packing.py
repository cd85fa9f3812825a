"""Packing: every token once, hardly any padding, and first-fit decreasing as a plain search does it."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lodestar.llm.packing import Rooms, WordTokenizer, pack, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def padding(lengths, length):
    return sum(length - n for n in lengths if n & n - 1)


def check(sizes, length, spare):
    packed = pack(sizes, length, spare)
    tokens = defaultdict(list)
    for pieces in packed:
        assert 0 < sum(p[2] for p in pieces) <= length
        for d, start, size in pieces:
            assert size > 0
            tokens[d] += range(start, start + size)
    assert {d: sorted(t) for d, t in tokens.items()} == {d: list(range(n)) for d, n in enumerate(sizes) if n}
    used = [sum(p[2] for p in pieces) for pieces in packed]
    assert all(length - n <= spare or not n & n - 1 for n in used)
    return packed


def test_packs_every_token_once():
    draw = random.Random(2)
    for _ in range(200):
        check([draw.choice([0, 1, 5, draw.randint(0, 200)]) for _ in range(draw.randint(0, 40))], 64, draw.choice([0, 3, 64]))


def test_first_fit_finds_the_first_sequence():
    draw = random.Random(3)
    sizes = [draw.randint(1, 60) for _ in range(300)]
    rooms, plain = Rooms(len(sizes), 64), [64] * len(sizes)
    for size in sizes:
        first = next(i for i, room in enumerate(plain) if room >= size)
        plain[first] -= size
        assert rooms.take(size) == first


def test_tokenizer_matches_the_library():
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    coder = WordTokenizer(open(TOKENIZER, encoding="utf-8").read(), memory=50)
    draw = random.Random(4)
    signs = "abcXYZ019 .,;:!?'’\"-<|>\n\t\x00\x1c\x85\xa0́ éÉßİΣς漢字½Ⅷ🙂"
    texts = ["", " ", "It's 10.5, isn't it?", "<|endoftext|> Hello.<|endoftext|>"]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(3000)]
    texts += [" ".join("".join(draw.choices("abcdeXYZ", k=draw.randint(1, 15))) for _ in range(9)) for _ in range(300)]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text.encode()), "<u4").tolist() == ids, text


def test_texts_encoded_together_look_up_each_word_once():
    class Counting(WordTokenizer):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    plain = Tokenizer.from_file(TOKENIZER)
    coder = Counting(open(TOKENIZER, encoding="utf-8").read())
    texts = ["", "One word", ".", "\n one WORD. ", "", "word,one!? Éé$$$", " ", ""] * 50
    found = coder.encode_all([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain.encode(text).ids for text in texts]
    assert coder.looked_up <= 7
    assert coder.encode_all([]) == []


def test_documents_with_odd_rows(spark):
    long = "word " * 20_000
    rows = [(1, "one two three", 5), (1, "one two three", 5), (2, None, 5), (3, "", 5), (None, long, 5), (None, None, 5), (4, long, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = pack_documents(df, TOKENIZER, length=1024, group_bytes=1000).toPandas()
    assert sorted(found[found["start"] == 0]["doc_tokens"]) == [1, 1, 1, 4, 4, 20_001, 20_001]
    assert found["length"].sum() == 40_013
    assert (found["ids"].str.len() == 4 * found["length"]).all()
    used = []
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        used.append(pieces["length"].sum())
    assert padding(used, 1024) <= 16 * len(used)
    assert pack_documents(df.limit(0), TOKENIZER).count() == 0
