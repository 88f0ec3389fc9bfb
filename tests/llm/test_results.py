"""Corpus operators against plain restatements of what they compute."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import os
import random
import re
import zlib
from collections import Counter
from itertools import product
from urllib.parse import quote

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from callstream.llm import decontaminate, packing, personal_data, queries, secret_scan, simhash, tokens
from callstream.llm.token_counts import unit_counts
from callstream.llm.top_inner_products import top_inner_products

# Characters that splitting rules, case folding and Unicode versions treat differently.
TRICKY = [*"ab  \n\tÉéß'sdl.!?,,..1_२٣日本ΣςİՀ²½Ⅷ\x1c\x85\xa0AB", "́", "​", "\U0001f600",
          "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", " the", "'ll", "word.", "word, "]


def _random_texts(alphabet, count, longest, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, longest))) for _ in range(count)]


def test_nearest_embeddings_match_sql(spark, sf001):
    with duckdb.connect() as duck:
        duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{sf001}/embeddings.parquet'")
        expected = duck.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(expected) == sorted(map(tuple, queries.nearest_embeddings(spark, sf001).collect()))


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if words and 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, make_docs):
    pick = random.Random(3)
    base = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(60)) for _ in range(40)]
    texts = base + [text.replace("a", "A", 1) for text in base[:10]] + [text + " end" for text in base] + ["", "x y"]
    found = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    prints = [_plain_fingerprint(text) for text in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 10


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 6])
def test_bit_sliced_comparison(radius):
    pick = np.random.default_rng(radius)
    prints = pick.integers(0, 2**63, 300, np.uint64)
    prints[100:] = prints[pick.integers(0, 100, 200)] ^ (np.uint64(1) << pick.integers(0, 64, 200).astype(np.uint64))
    ends = np.repeat([130, 131, 300], [130, 1, 169])
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, ends, radius) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, ends[i]) if np.bitwise_count(prints[i] ^ prints[j]) <= radius}


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    values = [1 << bit for bit in range(60)]
    prints = spark.createDataFrame([(value,) for value in values], "value long")
    linked = simhash.connected_components(simhash.link_fingerprints(prints, 2)).collect()
    assert {r.node for r in linked} == set(values[1:]) and {r.component for r in linked} == {1}


def test_reworded_question_is_found_only_with_consistent_values(spark, make_docs):
    question = "If Mary has 12 apples and buys 5 kg of pears from Tom, how many apples does Mary have after 12 days?"
    texts = [
        "Intro. If Anna has 31 apples and buys 7 miles of pears from Bob, how many apples does Anna have after 31 days? End",
        "If Anna has 31 apples and buys 7 kg of pears from Bob, how many apples does Carl have after 99 days?",
        "Nothing of the kind is asked here, though Mary has 12 apples.",
    ]
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.reworded) for r in decontaminate.find_leaks(make_docs(texts), items).collect()] == [(0, 9, True)]


def test_reworded_question_with_names_that_open_sentences(spark, make_docs):
    question = "Tom has 3 apples. Anna has 5 apples. Tom gives Anna 2 apples. How many apples does Anna have now?"
    texts = [
        "Bob has 3 apples. Mia has 5 apples. Bob gives Mia 2 apples. How many apples does Mia have now?",
        "Bob has 3 apples. Mia has 5 apples. Carl gives Eve 2 apples. How many apples does Zoe have now?",
        question,
    ]
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    found = decontaminate.find_leaks(make_docs(texts), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.coverage, r.reworded) for r in found] == [(0, 1.0, True), (2, 1.0, False)]


def test_personal_data_patterns():
    """Against the patterns as written, on made-up character soup."""

    def plain(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        rules = [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
        ]
        return [(kind, m.start(), m.end()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m)]

    for text in _random_texts("ab1234.@+- (_%2", 5000, 60):
        assert [span[:3] for span in personal_data.scan(text)] == plain(text), text


def test_personal_data_model_adds_forms_it_was_not_shown():
    """Made-up lines, none of them in the training table."""
    texts = ["please call 555-014-9933 tomorrow", "mail bob@corp now", "order 889213 of 2023-01-02", "a plain line", "card 4111 1111 1111 1112 no"]
    found = personal_data.find_in_texts(texts, personal_data.train())
    assert [personal_data.mask(text, spans) for text, spans in zip(texts, found)] == ["please call <PHONE> tomorrow", "mail <EMAIL> now", *texts[2:]]


def test_personal_data_beside_a_pattern_find():
    """Made-up contact lists: the patterns find one address, the model the other."""
    texts = ["write to anna@example.com, root@localhost please", "write to root@localhost, anna@example.com please"]
    found = personal_data.find_in_texts(texts, personal_data.train())
    assert [personal_data.mask(text, spans) for text, spans in zip(texts, found)] == ["write to <EMAIL>, <EMAIL> please"] * 2


def test_secrets_under_layers():
    """A made-up credential, encoded over and over, is traced to the outermost run."""
    secret = 'token = "abcdef123456"'
    layer = secret
    for wrap in (quote, lambda t: base64.b64encode(zlib.compress(t.encode())).decode(), lambda t: base64.b64encode(t.encode()).decode(), quote):
        layer = wrap(layer)
        assert {span[:3] for span in secret_scan.find_in_text(f"see {layer} there")} == {("assign", 4, 4 + len(layer) - (layer == quote(secret)) * 3)}
    assert secret_scan.find_in_text("%25" * 50 + " nothing") == []


def test_secret_encoded_twice_in_one_text():
    """A made-up credential; both places are found."""
    run = base64.b64encode(b'token = "abcdef123456"').decode()
    found = secret_scan.find_in_text(f"{run} and {run}")
    assert [span[:3] for span in found] == [("assign", 0, len(run)), ("assign", len(run) + 5, 2 * len(run) + 5)]


@pytest.mark.parametrize("pack", [bytes, zlib.compress])
@pytest.mark.parametrize("width", [64, 76])
def test_secret_in_wrapped_base64(pack, width):
    """A made-up credential that crosses a line break, with words and a dashed line around the block."""
    noise = "".join(random.Random(5).choices("ghijklmnop ", k=41 if width == 64 else 50))
    run = base64.b64encode(pack(f'{noise} token = "abcdef123456"'.encode())).decode()
    for indent in ("\n", "\r\n    "):
        block = indent.join(run[at : at + width] for at in range(0, len(run), width))
        text = f"the key{indent}{block}{indent}-----END"
        assert ("assign", text.index(block), text.index(block) + len(block)) in {span[:3] for span in secret_scan.find_in_text(text)}


@pytest.mark.parametrize("char", ["\xa0", "\ufeff", "\u200b", "\f"])
def test_secret_beside_unprintable_characters(char):
    """A made-up credential in encoded web text."""
    run = base64.b64encode(f'{char}token = "abcdef123456"'.encode()).decode()
    assert [span[:3] for span in secret_scan.find_in_text(run)] == [("assign", 0, len(run))]


@pytest.mark.parametrize("pack", [zlib.compress, gzip.compress, bz2.compress, lzma.compress])
def test_secrets_in_oversized_compressed_layers(monkeypatch, pack):
    """A made-up credential at every place relative to the ends of the pieces, among letters of two bytes."""
    monkeypatch.setattr(secret_scan, "MAX_LAYER_BYTES", 128)
    for ahead in range(0, 400, 7):
        run = base64.b64encode(pack(("é" * ahead + ' token = "abcdef123456" ' + "é" * 300).encode())).decode()
        assert [span[:3] for span in secret_scan.find_in_text(run)] == [("assign", 0, len(run))]


def test_token_ids_match_the_library():
    paths = [tokens.tokenizer_path(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]
    words, plain = tokens.unit_ids(paths[0]), [Tokenizer.from_file(path) for path in paths]
    for text in _random_texts(TRICKY, 5000, 14):
        assert np.frombuffer(words.text_ids(text), "<u4").tolist() == plain[0].encode(text, add_special_tokens=False).ids, text
        assert unit_counts(paths[1]).count(text) == len(plain[1].encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("plan", [packing.plan_matching, packing.plan_best_fit_decreasing])
def test_plans_place_every_document_without_gaps(plan):
    pick = random.Random(4)
    for _ in range(150):
        capacity = pick.choice([7, 12, 30, 64])
        lengths = Counter(pick.randint(1, capacity) for _ in range(pick.randint(0, 200)))
        placed, sequences = Counter(), {}
        for run in plan(dict(lengths), capacity):
            assert run.first == placed[run.length]
            placed[run.length] += run.sequences * run.per_sequence
            for sequence in range(run.sequences):
                for at in range(run.per_sequence):
                    sequences.setdefault(run.sequence + sequence, []).append((run.position + at * run.length, run.length))
        assert placed == lengths
        for pieces in sequences.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_token_matrix_restores_every_text(spark, sf0001):
    encoding = tokens.byte_level_encoding(tokens.tokenizer_path("byte_bpe_50k.tiktoken"))
    parts: dict[int, dict[int, list[int]]] = {}
    for row in queries.token_matrix(spark, sf0001).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 2048 and row.position_resets == row.segment_ends[:-1]
        for doc, start, begin, end in zip(row.doc_ids, row.starts, row.segment_ends, row.segment_ends[1:]):
            parts.setdefault(doc, {})[start] = ids[begin:end].tolist()
    for doc in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect():
        restored = [token for start in sorted(parts[doc.doc_id]) for token in parts[doc.doc_id][start]]
        assert restored.pop() == 50256 and encoding.decode(restored) == (doc.text or "")


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out").select("doc_id", "lang_pred")
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("lang IS NOT NULL").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 0


def test_scores_of_held_out_documents(spark, data_root):
    """The word-frequency score as stated; the tree does better than it on text it has not seen."""
    folder = os.path.join(data_root, "sf0.1")
    sums = queries.document_scores(spark, folder).where("held_out").selectExpr("sum(base_score)", "sum(score)").first()
    assert sums[1] > sums[0]


@pytest.mark.parametrize("size", [2_000_000, 40_000])
def test_scores_of_large_components_are_exact(spark, size):
    pick = random.Random(size)
    rows = [(i, [float(pick.randint(size - 40, size) * pick.choice([1, 1, 1, -1])) for _ in range(8)]) for i in range(600)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(vectors.where("vec_id < 20"), vectors, k=5).collect()
    whole = [(i, [int(64 * x) for x in v]) for i, v in rows]
    for query, wanted in whole[:20]:
        scores = sorted((-sum(a * b for a, b in zip(wanted, v)), i) for i, v in whole if i != query)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_token_ids_around_long_white_space():
    encoding, encode = (make(tokens.tokenizer_path("byte_bpe_50k.tiktoken")) for make in (tokens.byte_level_encoding, lambda path: tokens.text_encoder(path, "<u4")))
    for space in (" ", "\n", " \t", "　", "\x85 "):
        for before, after in (("", ""), ("x", ""), ("x", "y z"), ("", "\ty"), ("a ", "!")):
            text = before + space * 10_001 + after
            assert np.frombuffer(encode(text), "<u4").tolist() == encoding.encode_ordinary(text)
    ids = np.frombuffer(encode("x" + " " * 1_000_000 + "y"), "<u4").tolist()  # more than the encoding's own pattern can take
    assert encoding.decode(ids) == "x" + " " * 1_000_000 + "y"


@pytest.mark.parametrize("nested", ["%" + "25" * 50_000 + "70assword=abcdef123456", "\\u005c" + "u005c" * 20_000 + "u0070assword=abcdef123456"])
def test_secret_under_very_many_escapes(nested):
    """A made-up credential whose first letter is escaped again and again."""
    assert ("assign", 0, len(nested)) in {span[:3] for span in secret_scan.find_in_text(nested)}


@pytest.mark.parametrize("depth", range(1, 14))
def test_escapes_and_base64_at_every_depth(depth):
    """A made-up credential with a letter beyond ASCII, in base64 under escapes."""
    run = quote(base64.b64encode('é token = "abcdef123456"'.encode()).decode() + " é", safe="")
    for _ in range(depth):
        run = run.replace("%", "%25") + "%41"
    assert "assign" in {span.kind for span in secret_scan.find_in_text(run)}


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, lzma.compress])
def test_secret_in_the_second_of_joined_archives(pack):
    """A made-up credential behind another archive, as joining two files gives."""
    run = base64.b64encode(pack(b"first ") + pack(b'token = "abcdef123456"')).decode()
    assert [span[:3] for span in secret_scan.find_in_text(run)] == [("assign", 0, len(run))]


def test_exact_copies_of_short_and_numeric_questions(spark, make_docs):
    questions = ["What is 3 plus 5?", "Compute 3 + 5 + 7 + 9 + 11 + 13.", "A farmer has 9 cows and sells 4 of them. How many cows are left?"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [f"Some words before. {question} And after" for question in questions]
    texts += ["A farmer has twelve cows and sells seven of them. How many cows are left?", "What is this plus that? Compute nothing. A farmer has cows."]
    found = decontaminate.find_leaks(make_docs(texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(0, 0, False), (1, 1, False), (2, 2, False), (3, 2, True)]


def test_every_exact_copy_is_found(spark, make_docs):
    """Questions of any five or more words, with capitals, numbers and stops anywhere, inside other text."""
    pick = random.Random(8)
    words = ["Tom", "has", "3", "5.", "kg", "of", "The", "apples", "two", "SUM", "and", "Is", "days", "x", "7,5", "go!"]
    questions = [" ".join(pick.choices(words, k=pick.randint(5, 9))) for _ in range(60)]
    texts = [" ".join([*pick.choices("abcdefg", k=5), question.upper() if pick.random() < 0.2 else question, *pick.choices("hijklm", k=5)]) for question in questions]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(make_docs(texts), items).collect()}
    assert {(i, i) for i in range(len(questions))} <= found
    assert decontaminate.find_leaks(make_docs([" ".join(pick.choices("abcdefghijklm", k=200)) for _ in range(50)]), items).count() == 0


def test_names_and_addresses_that_the_training_lines_lack():
    """Made-up people and streets."""
    texts = {
        "We spoke with Karen Oduya yesterday.": "We spoke with <NAME> yesterday.",
        "The parcel for Mr. Petrosyan is at 48 Chestnut Avenue now.": "The parcel for <NAME> is at <ADDRESS> now.",
        "Er wohnt in der Rosenstraße 19, sagt Frau Özdemir.": "Er wohnt in der <ADDRESS>, sagt <NAME>.",
        "Sophie Marchand, 17 rue Voltaire, sophie@example.org": "<NAME>, <ADDRESS>, <EMAIL>",
    }
    texts |= dict.fromkeys([
        "The United Nations met in Geneva on Monday. The Road was closed.", "Mark my words. The Street is long.",
        "We read about Napoleon and the Eiffel Tower in Paris.", "Version 2.0 of the License",
    ])
    found = personal_data.find_in_texts(list(texts), personal_data.train())
    assert [personal_data.mask(text, spans) for text, spans in zip(texts, found)] == [masked or text for text, masked in texts.items()]


def test_given_documents_hold_no_names(spark, sf001):
    """The given documents are made of invented syllables, so every name found in them would be wrong."""
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert not any(span.kind in ("name", "address") for spans in personal_data.find_in_texts(texts, personal_data.train()) for span in spans)


def test_decoded_paths_are_the_best_of_all(spark):
    """Viterbi against every possible path."""
    model = personal_data.train().marked
    pick = np.random.default_rng(3)
    sequences = [pick.normal(size=(length, len(model.labels))) * 3 for length in (1, 2, 3, 4, 4)]

    def worth(scores, path):
        steps = [0, *path, 0]
        return sum(model.transitions[a, b] for a, b in zip(steps, steps[1:])) + sum(row[label] for row, label in zip(scores, path))

    for scores, path in zip(sequences, model.decode(sequences)):
        best = max(product(range(len(model.labels)), repeat=len(scores)), key=lambda other: worth(scores, other))
        assert tuple(path) == best
