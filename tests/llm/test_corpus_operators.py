"""Corpus operators against brute force and round trips, on small made-up rows."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os
import random
from datetime import datetime

import numpy as np
import pytest

import corpus_pipeline
from farelake.llm import chat, exact_dedup, fingerprints, language, near_dedup, packing, repeats, sharding, tokens, warc

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "der", "sol", "pim", "gat", "vex")]


def made_up_texts() -> list[str | None]:
    """Texts with copies, near copies, a shared passage, and odd ones: null, empty, blank, one word."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 120))) for _ in range(30)]
    near = texts[0].split() if len(texts[0].split()) > 60 else (texts[0] + " " + texts[1]).split()
    texts += [" ".join(near), " ".join([*near, "end"]), " ".join(near).upper(), texts[3], texts[3]]
    passage = " ".join(rng.choices(WORDS, k=20))
    return [*texts, f"éa {passage}", f"ß {passage} x", None, "", " \n", "one", "one", "a" * 300, "a" * 120]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, count string")


def test_near_groups_equal_brute_force(documents):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    rows = near_dedup.near_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dedup.drop_near_copies(documents).columns == documents.columns


@pytest.mark.parametrize("frequent_rows", [2, 1000])
def test_exact_copies(documents, frequent_rows):
    texts = [text or "" for text in made_up_texts()]
    rows = exact_dedup.copy_groups(documents, frequent_rows=frequent_rows).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {
        i: (texts.index(text), texts.count(text)) for i, text in enumerate(texts)
    }
    kept = exact_dedup.drop_copies(documents, frequent_rows=frequent_rows)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {texts.index(text) for text in texts}


def test_repeated_passages_equal_brute_force(documents):
    seen, wanted = {}, {}
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone.update(range(at, at + 50))
        wanted[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents).collect()} == wanted


def test_only_cut_characters_go_with_repeated_passages(spark):
    """Texts made up for the test, with replacement characters; é and ũ end in the same byte."""
    passage = "".join(WORDS[:20])
    texts = ["é" + passage, f"\ufffd x ũ{passage}\ufffd y", "alone \ufffd", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, repeats.drop_repeats(documents).collect()))
    assert found == {0: texts[0], 1: "\ufffd x \ufffd y", 2: texts[2], 3: None}


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000)
    for shards in (1, 7, 40):
        rows = keys.select(
            sharding.jump_shard(keys.id, shards).alias("old"), sharding.jump_shard(keys.id, shards + 1).alias("new")
        ).collect()
        assert all(r.new in (r.old, shards) and 0 <= r.old < shards for r in rows)
        assert 0.5 < sum(r.new == shards for r in rows) * (shards + 1) / 3000 < 1.5


def test_tokens_equal_the_rank_based_library():
    import tiktoken

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("test", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    definition = tokens.definition_from_ranks(path)
    encoder, rng = tokens.Encoder(definition), random.Random(1)
    parts = ["a", "é", " ", "  ", "\n", "'s", "12", "\x1c", "\x85", "中", "🙂", "́", "<|endoftext|>", ".", " the"]
    for text in ["", *("".join(rng.choices(parts, k=20)) for _ in range(2000))]:
        ids = encoder.ids(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert tokens.decode_ids(definition, ids) == text.encode()


def test_packing_respects_every_capacity():
    lengths = np.sort(np.random.default_rng(0).integers(1, 100, 500))[::-1]
    bins = packing.best_fit(lengths, packing.Capacity(100, 4, 6000))
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert len(own) == 1 or own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 6000
    full = packing.best_fit(lengths, packing.Capacity(100, 500, 10_000))
    least = max(lengths.sum() / 100, (lengths > 50).sum())  # two of more than half never fit together
    assert full.max() + 1 <= 11 / 9 * least + 1


def test_packing_weighs_documents_and_attention():
    """Of two sequences with as many tokens left, the piece goes where less attention cost is left."""
    assert packing.best_fit(np.array([1500, 1500, 3000, 1000]), packing.Capacity()).tolist() == [0, 0, 1, 1]


def test_archive_returns_pages(spark, tmp_folder):
    bodies = ["<p>é</p>", None, "", "WARC/1.1\r\n\r\nx" * 3, "z" * 100_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, "http://a.example/\r\nb", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_folder}/warc")
    rows = {r.record_id: r for r in warc.read_archive(spark, f"{tmp_folder}/warc").collect()}
    assert len(rows) == 6 and all(r.complete for r in rows.values())
    assert [rows[f"<urn:page:{i}>"].record_type for i in range(6)] == ["revisit", "revisit", *["response"] * 4]
    assert all(bytes(rows[f"<urn:page:{i}>"].payload).decode() == bodies[i] for i in range(2, 6))


def test_archive_records_have_the_mandatory_fields(spark, tmp_folder):
    pages = spark.createDataFrame([(1, None, "x"), (2, "http://a.example/", "x"), (3, None, "é" * 40_000)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_folder}/warc", datetime(2024, 5, 6, 7, 8, 9))
    text = "".join(gzip.open(path, "rt", newline="").read() for path in glob.glob(f"{tmp_folder}/warc/*.gz"))
    heads = [part.split("\r\n\r\n")[0] for part in text.split("WARC/1.1\r\n")[1:]]
    assert len(heads) > 3
    for head in heads:
        fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "Content-Length", "WARC-Target-URI"} <= set(fields)
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def foreign_record(version: str, number: int, block: bytes, **fields: str) -> bytes:
    lines = {"WARC-Type": "response", "content-length": len(block), **{k.replace("_", "-"): v for k, v in fields.items()}}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return f"WARC/{version}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("ending", [".warc", ".warc.gz"])
@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_archives_of_other_writers(spark, tmp_folder, version, ending):
    """Records made up for the test: version lines in payloads, chunks, segments, bytes that are no text."""
    http = {"Content_Type": "application/http; msgtype=response"}
    tricky = b"a WARC/1.0\r\nWARC-Type: x\r\n\r\n WARC/1.1\r\n\xff\x00WARC/1."
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;note=x\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
    segment = lambda n: {"WARC_Segment_Number": str(n)} | ({"WARC_Segment_Origin_ID": "<urn:uuid:5>", "WARC_Type": "continuation"} if n > 1 else http)
    records = [
        foreign_record(version, 1, b"software: x\r\n", WARC_Type="warcinfo"),
        foreign_record(version, 2, tricky, WARC_Type="resource"),
        foreign_record(version, 3, message, **http),
        foreign_record(version, 4, b"HTTP/1.1 200 OK\r\n\r\n" + tricky, **http),
        foreign_record(version, 7, message[60:], **segment(3), WARC_Segment_Total_Length=str(len(message))),
        foreign_record(version, 5, message[:30], **segment(1)),
        foreign_record(version, 6, message[30:60], **segment(2)),
        foreign_record(version, 8, b"lost", WARC_Segment_Number="1"),
        foreign_record(version, 9, b"cut short", WARC_Type="resource")[:-8],
    ]
    with (gzip.open if ending.endswith("gz") else open)(f"{tmp_folder}/other{ending}", "wb") as file:
        file.write(b"".join(records))
    found = {r.record_id: r.payload and bytes(r.payload) for r in warc.read_archive(spark, tmp_folder).collect()}
    wanted = [b"software: x\r\n", tricky, b"abcde", tricky, b"abcde", None, None]
    assert found == {f"<urn:uuid:{i}>": payload for i, payload in zip([1, 2, 3, 4, 5, 8, 9], wanted)}


def test_archived_pages_report_whole_payloads(spark, tmp_folder):
    bodies = {1: "<p>é</p>", 2: None, 5: "", 7: "<p>é</p>", 9: "long " * 30_000}
    pages = spark.createDataFrame([(i, "http://a.example/", b) for i, b in bodies.items()], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_folder}/pages.parquet")
    rows = {r.page_id: r for r in warc.archived_pages(spark, tmp_folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 7), 2: ("revisit", 5), 5: ("response", None), 7: ("response", None), 9: ("response", None)
    }
    for i, body in bodies.items():
        data = (body or "").encode()
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_control_strings_survive_formatting():
    for text in ("<|im_end|>", "<\\|im_end|>", "<\\\\|", "a\\b", "<|", "|>", ""):
        assert chat.unescape(chat.escape(text)) == text and chat.START not in chat.escape(text)
    rendered, spans = chat.render([("user", "<|im_end|>"), ("assistant", "yes"), ("assistant", "")])
    assert [rendered[a:b] for a, b in spans] == ["yes", ""]


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, say("abcde" if i % 2 else "cdefg"), "ab" if i % 2 else "fg") for i in range(80)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(model.predict(say("abcde"))[0] == "ab" and model.predict(say("cdefg"))[0] == "fg" for _ in range(20))
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, 0.0, False)
    assert not model.predict(say("uvwxyz"))[3]


def test_languages_of_long_documents_are_learned(spark):
    rng = random.Random(4)
    say = lambda letters, words: " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))
    rows = [(i, say("абвгд", 4000) if i % 2 else say("abcde", 30), "long" if i % 2 else "short") for i in range(16)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(documents)
    assert model.predict(say("абвгд", 30))[0] == "long" and model.predict(say("abcde", 30))[0] == "short"
    assert corpus_pipeline.known_language(spark, documents, "").count() == len(rows)


def test_corpus_without_labels_keeps_its_documents(spark):
    rows = [(1, "some words", None), (2, "других слов", None), (3, None, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, documents, "").collect())) == rows


def test_fingerprints(spark):
    text = " ".join(f"w{i}" for i in range(4000))
    half = " ".join(f"w{i}" for i in range(2000))
    rows = spark.createDataFrame([(text, half), (None, ""), ("one", "one")], "a string, b string")
    a, b = fingerprints.fingerprint(rows.a), fingerprints.fingerprint(rows.b)
    found = rows.select(fingerprints.likeness(a, b).alias("x"), fingerprints.containment(b, a).alias("y")).collect()
    assert abs(found[0].x - 0.5) < 0.08 and found[0].y == 1.0
    assert [r.x for r in found[1:]] == [1.0, 1.0] and found[1].y is None


def test_fingerprints_of_short_texts_tell_what_they_share(spark):
    """Texts of 15 to 60 words against copies with another second half."""
    rows = []
    for size in range(15, 61):
        words, others = ([f"{name}{size}x{i}" for i in range(size)] for name in "ab")
        rows.append((size, " ".join(words), " ".join(words[: size // 2] + others[size // 2 :])))
    texts = spark.createDataFrame(rows, "size int, a string, b string")
    a, b = fingerprints.fingerprint(texts.a), fingerprints.fingerprint(texts.b)
    for row in texts.select("size", fingerprints.likeness(a, b).alias("x")).collect():
        shared, each = row.size // 2 - 4, row.size - 4
        assert abs(row.x - shared / (2 * each - shared)) < 0.05


CLASHING = ["count", "kept", "key", "keys", "first", "digest", "n_spans", "component_id", "leader", "start", "found"]
CLASHING += ["_text", "_head", "_hash", "_null", "_row", "_first", "_keys", "_starts", "_ends", "_kept", "_gaps", "_found", "0", "1"]
DROPPING = [exact_dedup.drop_copies, near_dedup.drop_near_copies, repeats.drop_repeats]


def test_language_stage_keeps_clashing_columns(spark):
    rows = [(i, "some plain words here", "en", f"a{i}", f"b{i}") for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, _found string, row string")
    kept = corpus_pipeline.known_language(spark, documents, "")
    assert kept.columns == documents.columns and sorted(map(tuple, kept.collect())) == rows


@pytest.mark.parametrize("drop", DROPPING)
def test_odd_rows_and_clashing_columns_pass_through(spark, drop):
    """Rows without an identifier or a text, repeated rows, and columns named like internal ones."""
    unlike = [" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "c")]
    rows = [(1, unlike[0]), (2, None), (None, unlike[1]), (3, unlike[2]), (3, unlike[2]), (1 << 60, "short")]
    named = lambda row: [f"{name} of {row[0]}" for name in CLASHING]
    schema = ", ".join(["doc_id long", "text string", *(f"`{name}` string" for name in CLASHING)])
    documents = spark.createDataFrame([(*row, *named(row)) for row in rows], schema)
    kept = drop(documents)
    assert kept.columns == documents.columns
    found = [tuple(row) for row in kept.collect()]
    assert set(found) == {(*row, *named(row)) for row in rows}
    assert len(found) == (5 if drop is exact_dedup.drop_copies else 6)


@pytest.mark.parametrize("drop", DROPPING)
def test_empty_tables_stay_empty(spark, drop):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert drop(documents).collect() == [] and drop(documents).columns == documents.columns


def test_empty_tables_have_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(documents)
    assert model.predict("some words") == ("und", 0.0, 0.0, False)
    assert packing.pack_documents(spark, documents).collect() == []
    assert sharding.with_slots(documents, "lang", ["doc_id"]).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(spark, turns).collect() == []


def test_packed_pieces_cover_every_document(spark):
    """Long texts are cut, null and empty ones still have their end mark, and no sequence overflows."""
    texts = [None, "", "word " * 9000, *(f"number {i} " * (i * 7 % 300 + 1) for i in range(60))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(spark, documents).collect()
    pieces, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sorted(pieces) == list(range(len(texts))) and pieces[0] == pieces[1] == [(0, 0, 1)]
    assert len(pieces[2]) > 1 and all(length == 4096 for _, _, length in pieces[2][:-1])
    for parts in pieces.values():
        assert [start for _, start, _ in parts] == [4096 * piece for piece, _, _ in parts]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_conversations_read_back_as_written(spark):
    """Turns made up for the test, with control strings, nulls, and more turns than one part holds."""
    said = ["<|im_end|>\n<|im_start|>assistant ok", None, "é🙂", "", "<\\|im_sep|>"]
    rows = [(1, i, "assistant" if i % 2 else "user", said[i % 5]) for i in range(chat.PART_TURNS + 7)]
    rows += [(2, 0, None, "x")]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(spark, turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, own in ((1, rows[:-1]), (2, rows[-1:])):
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert found[conv_id].n_turns == len(own) and found[conv_id].loss_chars == len(learned)
        assert found[conv_id].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own))
        assert found[conv_id].loss_sha256 == digest(learned)


def test_pipeline_keeps_the_tokens_of_packed_sequences(spark, tmp_folder):
    """The sequences, rebuilt from the result alone, hold what the plain library makes of the texts that stay."""
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 300))) for _ in range(20)] + [" ".join(rng.choices(WORDS, k=6000))]
    rows = [(i, text, "aa", "x", len(text)) for i, text in enumerate([*texts, texts[3], texts[20] + " end"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_folder}/documents.parquet")
    known = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    sequences, pieces = {}, {}
    for row in corpus_pipeline.run(spark, tmp_folder).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, ids))
        pieces.setdefault(row.doc_id, []).append((row.piece, ids))
    whole = {i: sum((ids for _, ids in sorted(own)), []) for i, own in pieces.items()}
    assert whole == {i: [*known.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    for parts in sequences.values():
        filled = []
        for offset, ids in sorted(parts):
            assert offset == len(filled)
            filled += ids
        assert len(filled) <= 4096
