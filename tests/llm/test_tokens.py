import gc
import json
import random
import weakref

import numpy as np
from tokenizers import Tokenizer

from headway.llm.tokens import TokenAutomaton, _runs, decode, encode, read_settings, vocabulary_path
from tests.llm.texts import ODD, sentences


def strange_texts():
    rng = random.Random(7)
    pools = ["aab's ", "thequickbrown'll ", "é́éÅΣσς İß ", "1²٣x ", "\x85 \x1c​ a", "<|endoftext|> ", "!?--..", "日本語😀 ", "aaaaaaaaab"]
    return ["".join(rng.choice(rng.choice(pools)) for _ in range(rng.randint(1, 60))) for _ in range(3000)] + [
        "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "ΑΣ ΣΑΣ", "it's we'll they'RE",
    ]


def test_encoding_and_decoding_equal_the_tokenizer(spark):
    texts = [*ODD, *strange_texts(), *sentences(4, 50)]
    known = Tokenizer.from_file(vocabulary_path())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for row in decode(encode(docs, vocabulary_path()), vocabulary_path()).collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids, repr(row["text"])
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_words_of_few_letters_equal_the_tokenizer():
    rng = random.Random(8)
    automaton, known = TokenAutomaton(read_settings(vocabulary_path())), Tokenizer.from_file(vocabulary_path())
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 25))) for letters in ("a", "ab", "the", "inganto", "abcdefghijklmnopqrstuvwxyz") for _ in range(3000)]
    for word, encoded in zip(words, known.encode_batch(words, add_special_tokens=False)):
        assert automaton.encode_run(word) == encoded.ids, word


def test_a_worker_keeps_its_table_only_as_long_as_the_settings(spark):
    shared = spark.sparkContext.broadcast(json.dumps(read_settings(vocabulary_path())))
    table = weakref.ref(_runs(shared))
    assert table() is not None and _runs(shared) is table()
    del shared
    gc.collect()
    assert table() is None
