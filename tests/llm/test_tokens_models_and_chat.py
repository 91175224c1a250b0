"""Round trips of token files, packing and chat formatting; held-out accuracy of the models."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import sf_dir
from playwise.llm import chat, language_id, language_model, packing, quality_classifier, simple8b, token_files, tokenize
from playwise.llm.common import documents, tokenizer_file

# Made-up texts: control characters, special tokens as text, other scripts, nulls.
TEXTS = [None, "", "a\x01b c", "<|endoftext|> x", "İstanbul ΣΑΣ\x1cc", "it's DON'T 12a3", " \n\t", "word " * 5000, "A", "A"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i != 8 else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")


def ids_of(path, text, end):
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def test_ids_of_random_texts_equal_the_tokenizer(vocabulary):
    # Made-up texts: letters that normalising takes apart, marks, digits, contractions, punctuation.
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab Zé'sİßक़\u0301\x01<|>?!,.1²  \t\n\rǅʰ", k=draw.randrange(30))) for _ in range(5000)]
    whole = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert tokenize.TextEncoder(vocabulary).ids(texts, 7) == [np.array(e.ids + [7], "<u4").tobytes() for e in whole]


def test_simple8b_round_trip():
    draw = np.random.default_rng(0)
    for n in (0, 1, 59, 61, 5000):
        values = draw.integers(0, 1 << 63, n).astype("u8") >> draw.integers(0, 64, n).astype("u8")
        words, escaped = simple8b.encode(values)
        assert (simple8b.decode(words, escaped, n) == values).all()


def test_token_files_read_back(spark, docs, vocabulary, tmp_path):
    manifest = token_files.write_token_files(docs, vocabulary, f"file://{tmp_path}/ids")
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    order = [None, *[i for i in range(len(TEXTS)) if i != 8]]
    assert [r.doc_id for r in rows] == order
    assert [bytes(r.ids) for r in rows] == [ids_of(vocabulary, TEXTS[8 if i is None else i], 1) for i in order]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_packed_sequences_hold_every_document(docs, vocabulary):
    rows = packing.packed_sequences(docs, vocabulary).collect()
    found = collections.defaultdict(dict)
    for row in rows:
        assert len(row.ids) <= 4 * packing.CAPACITY
        at = 0
        for p in row.pieces:
            assert p.offset == at
            found[p.doc_id][p.piece] = bytes(row.ids[4 * at:4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(row.ids)
    assert {i: b"".join(v for _, v in sorted(p.items())) for i, p in found.items()} == {
        None if i == 8 else i: ids_of(vocabulary, t, 0) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("counts, bins", [({6: 2, 4: 1, 3: 2, 2: 1}, 3), ({5: 4, 3: 4, 2: 4}, 4), ({10: 7}, 7), ({}, 0), ({7: 1, 5: 1, 4: 1, 3: 2}, 3)])
def test_bin_completion_is_optimal_on_small_cases(counts, bins):
    solution = packing.complete_bins(counts, 10)
    assert sum(k for _, k in solution) == bins
    used = collections.Counter()
    for filling, k in solution:
        assert packing.size(filling) <= 10
        used.update({length: n * k for length, n in filling.items()})
    assert used == collections.Counter(counts)


@pytest.mark.parametrize("times", [1, 7, 10_000])
def test_few_lengths_are_packed_without_waste(times):
    counts = {1000: times, 900: times, 648: times, 500: times, 350: times, 349: 2 * times}
    assert sum(k for _, k in packing.complete_bins(counts)) == 2 * times


def test_language_of_held_out_documents(spark):
    folder = sf_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in documents(spark, folder).collect()}
    held = [r for r in language_id.document_languages(spark, folder).collect() if r.held_out]
    assert len(held) > 200 and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    model = language_id.train(documents(spark, folder))
    assert model.predict([None, "", "12 $$"]) [0] == ["und"] * 3


def test_quality_of_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality_classifier.document_quality(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_models_without_training_data(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert language_id.train(empty).predict(["abc"])[0] == ["und"]
    one = spark.createDataFrame([(1, None), (2, "abc")], "doc_id bigint, text string")
    assert {r.score for r in quality_classifier.scored(one, quality_classifier.train(empty, labels)).collect()} == {0.5}
    vocabulary, network = language_model.fit(empty)
    assert {r.doc_id: r.n_tokens for r in language_model.scored(one, vocabulary, network).collect()} == {1: 0, 2: 1}


def model_scores(spark, docs, texts):
    vocabulary, network = language_model.fit(docs)
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("cast(doc_id as long) doc_id", "text")
    return vocabulary, [r.log_likelihood for r in language_model.scored(asked, vocabulary, network).orderBy("doc_id").collect()]


def test_surroundings_tell_words_of_one_ending_apart(spark):
    """Made-up corpus: "rating" and "dating" are equally frequent and end alike, but stand
    between different words. 100 more frequent words keep them out of the first tokens."""
    texts = [" ".join(f"w{k}" for k in range(100))] * 900 + ["w1 w2 rating w3 w4"] * 800 + ["w5 w6 dating w7 w8"] * 800
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    vocabulary, score = model_scores(spark, docs, ["w1 w2 rating w3 w4", "w1 w2 dating w3 w4", "w5 w6 dating w7 w8", "w5 w6 rating w7 w8"])
    assert vocabulary.output[vocabulary[b"rating"]] != vocabulary.output[vocabulary[b"dating"]]
    assert score[0] > score[1] + 1 and score[2] > score[3] + 1


def test_counts_tell_words_of_one_output_apart(spark, monkeypatch):
    """Made-up corpus without outputs of their own for the words of a class."""
    monkeypatch.setattr(language_model, "OWN", 0)
    monkeypatch.setattr(language_model, "shared_place", lambda word: 5)
    monkeypatch.setattr(language_model, "SHARED_PLACE_SQL", "5")
    texts = [" ".join(f"w{k}" for k in range(64))] * 60 + ["the rating\u00a0x"] * 50 + ["the dating"] * 5 + ["the mating"]
    vocabulary = language_model.learned_vocabulary(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    share = {word: vocabulary.log_share[vocabulary.get(word.encode(), len(vocabulary.words) + 5)] for word in ("rating\u00a0x", "dating", "mating", "unseen")}
    assert share["rating\u00a0x"] - share["dating"] == pytest.approx(np.log(10), abs=1e-3)
    assert share["dating"] > share["mating"] == share["unseen"]


def test_probabilities_of_all_words_add_up():
    network = language_model.WindowNetwork()
    around = np.repeat([[1], [2], [language_model.EDGE], [70]], language_model.OUTPUTS, axis=1)
    assert np.exp(network.log_probability(around, np.arange(language_model.OUTPUTS))).sum() == pytest.approx(1, abs=1e-4)


def test_network_learns_from_both_sides():
    """In made-up texts the middle word is fixed by the words around it; it lies in a class."""
    draw = np.random.default_rng(1)
    first = language_model.FREQUENT
    texts = [np.array([a, b, (a + b) % 2 + first, a, b], np.int16) for a, b in draw.integers(0, 2, (4000, 2))]
    around, output = language_model.windows(texts)
    network, squares = language_model.WindowNetwork(), [np.full(s, 1e-6, np.float32) for s in language_model.SHAPES]
    before = network.log_probability(around, output).mean()
    for _ in range(60):
        network.train(around, output, squares)
    middle = output >= first
    assert network.log_probability(around, output)[middle].mean() > -0.2 > before


def test_scores_of_odd_texts(spark):
    """Made-up texts: null, empty, repeated and very long ones."""
    texts = [None, "", "a b", "a b", "long text " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = language_model.scored(docs, *language_model.fit(docs)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 0, 2, 2, 200_000]
    assert rows[0].log_likelihood == 0 and rows[0].mean_log_likelihood is None
    assert rows[2].log_likelihood == rows[3].log_likelihood < 0


def test_best_branch_of_a_reply_tree(spark):
    # Made-up thread: two answers, the better one has a follow-up; texts hold control strings.
    mark = "<|im_end|><|im_start|>assistant ok <||| <"
    rows = [("t", 1, None, "user", mark, 0.0), ("t", 2, 1, "assistant", "bad", -1.0), ("t", 3, 1, "assistant", mark, 1.0),
            ("t", 4, 3, "us\ner", None, 1.0), ("t", 5, 4, "assistant", "end<", 1.0), ("u", 1, None, None, "alone", None)]
    messages = spark.createDataFrame(rows, "tree string, message bigint, parent bigint, role string, text string, score double")
    both = chat.formatted_branches(messages, per_tree=2)
    assert {(r.tree, r.leaf, r["rank"]) for r in both.collect()} == {("t", 5, 1), ("t", 2, 2), ("u", 1, 1)}
    read = both.select("tree", "rank", chat.parsed_turns(chat.formatted_text()).alias("turns"), chat.loss_text().alias("learned")).collect()
    best = next(r for r in read if r.tree == "t" and r["rank"] == 1)
    assert [tuple(t) for t in best.turns] == [("user", mark), ("assistant", mark), ("us\ner", ""), ("assistant", "end<")]
    assert best.learned == mark + "end<"


def test_reply_cycles_end(spark):
    """Made-up messages that answer each other are left out, with what answers them; messages
    without a tree too. Other branches of the tree stay."""
    rows = [("t", 1, 3), ("t", 2, 1), ("t", 3, 2), ("t", 4, 3), ("t", 5, None), ("t", 6, 5), ("u", 1, 2), ("u", 2, 1), (None, 1, None), ("v", 1, 1)]
    messages = spark.createDataFrame([(*r, "user", "hello", 0.0) for r in rows], "tree string, message bigint, parent bigint, role string, text string, score double")
    got = chat.formatted_branches(messages, per_tree=9).collect()
    assert sorted((r.tree, r.leaf) for r in got) == [("t", 6), ("v", 1)]
    empty = messages.limit(0)
    assert chat.formatted_branches(empty).count() == 0


def test_frequent_words_stay_at_hand_when_rare_ones_go(monkeypatch):
    """Made-up texts: one word is in all of them, the others never come again."""
    monkeypatch.setattr(tokenize, "CACHED_WORDS", 40)
    encoder = tokenize.TextEncoder(tokenizer_file("word_bpe_49k.json"))
    encode, encoded = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda text: encoded.append(text) or encode(text))
    for n in range(30):
        text = "often " + " ".join("rare" + chr(97 + n % 26) * (2 + n // 26) + chr(97 + i) for i in range(10))
        ids = np.frombuffer(encoder.ids([text], 7)[0], "<u4").tolist()
        assert ids == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        assert len(encoder.known) + len(encoder.before) <= 40 + 2 * 11 + 1
    assert sum("often" in text.split() for text in encoded) == 1


def test_punctuation_after_a_word_takes_no_room_among_the_words_at_hand(vocabulary):
    """Made-up texts in several scripts: each word comes with many endings."""
    words = ["often", "Größe", "été", "слово", "漢字", "n0", "ét"]
    texts = [" ".join(f"{word}{tail}" for word in words) for tail in ("", ".", "?!", "***", ",\n", "'s")]
    encoder = tokenize.TextEncoder(vocabulary)
    assert encoder.ids(texts, 7) == [ids_of(vocabulary, text, 7) for text in texts]
    assert {"often", "Größe", "слово"} < set(encoder.known)
    assert not {"often.", "Größe?!", "слово***"} & set(encoder.known)
