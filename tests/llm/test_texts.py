"""Text operators against brute force and the tokenizers' own libraries, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlens.llm import (language, mixing, packing, passages, personal_data, repetition, syncmers,
                          token_counts, warc)
from roadlens.llm.texts import WordTable, tokenizer_file

SCHEMA = "doc_id long, text string, source string, lang string, start long"
# Made-up documents: null, empty, blank, repeated, long and without white space; `start` clashes with result names.
WORDS = "the cat sat on a mat and saw three small dogs run over green hills toward an old red house".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


ROWS = [(1, None, "a", "en", 5), (2, "", None, None, 5), (3, " \n\t ", "b", "en", 5), (4, sentence(1, 200), "a", "en", 5),
        (5, sentence(1, 200), "a", "fr", 5), (6, sentence(2, 3000), None, "en", 5), (7, "x" * 5000, "b", None, 5),
        (8, "word", "b", "en", 5), (9, sentence(3, 30) + " " + sentence(4, 60), "c", "en", 5),
        (10, sentence(5, 25) + " " + sentence(4, 60) + " end", "c", "de", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_token_counts_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer_file("piece_bpe_32k.model")
    merger, model, draw = token_counts.PieceMerger(file), SentencePieceProcessor(model_file=file), random.Random(3)
    letters = "aaabbe éß▁中\n\t  <s>0123ttthhe.,😀 "
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    texts += [" " * n + "a" for n in range(50)] + ["x" + " " * n + "\n" for n in range(50)] + ["ab" * 1500 + "  c"]
    assert token_counts.piece_counts(texts, merger, WordTable(merger.count)) == [len(x) for x in model.encode(texts)]
    rows = token_counts.count_tokens(docs, file, 10).collect()
    assert [r["n_tokens"] for r in rows] == [len(x) for x in model.encode([r[1] or "" for r in ROWS])]
    assert rows[0]["n_bytes"] == 0 and rows[3]["over_limit"] and rows[3]["start"] == 5


def test_packing_keeps_every_token(spark, docs, none):
    from tokenizers import Tokenizer

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    same, draw = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), random.Random(4)
    texts = ["".join(draw.choice(["a", "the", " ", "  ", "\n", "é", "中", "'s", "12", "<|endoftext|>"]) for _ in range(30))
             for _ in range(2000)]
    assert [packing.byte_encoding(ranks).encode(t, allowed_special="all") for t in texts] == [
        x.ids for x in same.encode_batch(texts, add_special_tokens=False)]
    pieces = packing.pack_documents(docs, ranks).toPandas()
    for _, rows in pieces.sort_values("start").groupby("doc_id"):
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all()
        assert rows["length"].sum() == rows["doc_tokens"].iloc[0]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all() and rows["length"].sum() <= 1024
    assert set(pieces["doc_id"]) == {r[0] for r in ROWS}
    assert packing.pack_documents(none, ranks).count() == 0


def test_repetition_against_brute_force(docs, none):
    def plain(text: str) -> tuple:
        words = text.split()
        longest = [0] * len(words)
        for i in range(len(words)):
            for j in range(len(words)):
                n = 0
                while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                    n += 1
                longest[i] = max(longest[i], n if n >= 8 else 0)
        spans = [{k for i, n in enumerate(longest) for k in range(i, i + min(n, most))} for most in (8, 10**6)]
        return len(words), *map(len, spans), max(longest, default=0)

    draw = random.Random(5)
    texts = ["", "a " * 40] + [" ".join(draw.choice("abc") for _ in range(draw.randint(1, 40))) * draw.choice((1, 2)) for _ in range(150)]
    found = repetition.repetition_counts(texts)[["n_words", "n_repeat_words", "covered_words", "longest_repeat"]]
    assert [tuple(r) for r in found.to_numpy().tolist()] == [plain(t) for t in texts]
    kept = {r["doc_id"]: r["kept"] for r in repetition.judge_repetition(docs).collect()}
    assert kept[4] and not kept[1] and len(kept) == len(ROWS)
    assert repetition.judge_repetition(none).count() == 0


def test_personal_data_against_plain_patterns(docs):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]

    def holds(kind: int, text: str) -> bool:
        digits = [int(c) for c in text if c.isdigit()]
        odd = sum(digits[::-1][::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[::-1][1::2])
        return (True, kind == 1 and max(map(int, text.split("."))) <= 255, 12 <= len(digits) <= 19 and odd % 10 == 0,
                9 <= len(digits) <= 15)[kind]

    draw = random.Random(6)
    parts = ["a", "@", "@", ".", ".", "b", "-", "+", "1", "2", "25", "0", " ", "(", ")", "é", "4111111111111111", "+1 "]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))
        plain = sorted((m.start(), kind, m.end()) for kind, p in enumerate(patterns) for m in re.finditer(p, text) if holds(kind, m[0]))
        assert plain == [tuple(s[:3]) for s in personal_data.find_spans(text) if s.kind < 4]
    # Invented data: an account number with a right and one with a wrong checksum, and a number near "call".
    text = "iban GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32, call (020) 555 0199 or a.b@c.example"
    assert personal_data.redact(text, personal_data.find_spans(text)).count("<") == 3
    assert [r["text"] for r in personal_data.remove_personal_data(docs).collect()] == [r[1] for r in ROWS]


def test_account_numbers_between_other_capitals_and_digits():
    # Invented texts around the usual sample account numbers.
    one, two = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    for text in ("{} BIC WESTGB22", "{} I will pay", "{} 2024", "NR 7 AB12 {} OK", "{}", "({})"):
        for number in (one, two, one.replace(" ", "")):
            whole = text.format(number)
            found = [whole[s.start:s.end] for s in personal_data.find_spans(whole) if s.kind == personal_data.KINDS.index("iban")]
            assert found == [number], whole
    assert list(personal_data.accounts(f"{one} {two}")) == [(0, len(one)), (len(one) + 1, len(one) + 1 + len(two))]
    assert not list(personal_data.accounts("GB83 WEST 1234 5698 7654 32 OK"))


def test_numbers_are_those_of_the_whole_text():
    """Looking only at a text's numbers finds what the patterns find in all of it, whatever stands around them."""
    account = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
    draw = random.Random(8)
    # Invented pieces of numbers, some with right checksums.
    parts = ["a", "X", " ", " ", ".", "-", "/", "+", "(", ")", "\n", "é", "٣", "1", "25", "020", "555 0199", "1.2.3.4",
             "4111 1111 1111 1111", "+1 202-555-0123", "GB82 WEST 1234 5698 7654 32", "AB12"]
    seen = Counter()
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 20)))
        plain = [(m.start(), kind, m.end()) for kind, (pattern, holds) in personal_data.PATTERNS.items()
                 for m in pattern.finditer(text) if holds(m[0])]
        assert sorted(personal_data.numbers(text)) == sorted(plain), text
        assert personal_data.IBAN.findall(text) == account.findall(text), text
        seen.update(kind for _, kind, _ in plain)
        assert [*personal_data.spans_of_all(pa.array([text]))] == [personal_data.find_spans(text)]
    assert set(seen) == set(personal_data.PATTERNS)
    assert not list(personal_data.numbers("")) and not list(personal_data.numbers("in 2024, 15 of 300"))


def test_personal_data_of_a_folder(spark, tmp_path):
    # Invented documents: null, empty, without any number, repeated ids, a missing id beside a large one.
    rows = [(1, None), (2, ""), (3, "no number at all, é"), (4, "a.b@c.example or 10.0.0.1"), (4, "a.b@c.example or 10.0.0.1"),
            (4, "call +1 202-555-0123"), (None, "iban GB82 WEST 1234 5698 7654 32"), (2**60 + 1, "in 2024"), (5, "tel 020 555 0199")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    spans = [personal_data.find_spans(text or "") for _, text in rows]
    assert [(r["doc_id"], r["spans"]) for r in found] == [
        (name, ",".join(f"{personal_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in some)) for (name, _), some in zip(rows, spans, strict=True)]
    assert [r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] for r in found] == [0, 0, 0, 2, 2, 1, 0, 0, 0]
    assert found[0]["base_sha256"] == found[6]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_only_texts_with_a_sign_of_personal_data_are_read(monkeypatch):
    texts = [None, "", "no number", "in 2024, 15 of 300", "GB82WEST12345698765432", "a@b.example", "1.2.3.4", "tel 020 5550"]
    read = []
    monkeypatch.setattr(personal_data, "find_spans", lambda text: read.append(text) or [])
    assert [*personal_data.spans_of_all(pa.array(texts))] == [[]] * len(texts)
    assert read == texts[4:]
    read.clear()
    assert [*personal_data.spans_of_all(pa.array(texts).slice(3))] == [[]] * 5
    assert read == texts[4:]


def test_languages_on_held_out_texts(spark, docs, none):
    draw = random.Random(7)
    letters = {"xx": "abcdef", "yy": "uvwxyz"}
    rows = [(i, " ".join("".join(draw.choice(letters[lang]) for _ in range(5)) for _ in range(20)), lang)
            for i, lang in enumerate(["xx", "yy"] * 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.filter(~language.held_out()))
    found = language.identify_language(table.filter(language.held_out()), model).collect()
    assert found and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] in letters
    assert language.identify_language(docs, language.fit_languages(none)).filter("lang_pred <> 'und'").count() == 0


def test_copies_of_a_text_count_once_for_its_language(spark):
    rows = [(sentence(i, 20), lang) for i in range(40) for lang in ("xx", "yy")[:1 + i % 2]]
    plain, copied = (language.fit_languages(spark.createDataFrame(table, "text string, lang string"))
                     for table in (rows, rows + rows[:1] * 500))
    assert plain.words == copied.words and np.array_equal(plain.votes, copied.votes)


def test_mix_comes_near_its_targets(spark, docs, none):
    draw = random.Random(9)
    rows = [(i, "w " * draw.randint(1, 300), draw.choice("aaab"), None, 0) for i in range(900)]
    table = spark.createDataFrame(rows + ROWS[:0], SCHEMA)
    mix = mixing.mix_sources(table, (3, 1), epochs=1.5, block=100).toPandas()
    assert len(mix) == 900 and mix["copies"].max() <= 2
    for _, part in mix.groupby("source"):
        assert abs((part["copies"] * part["size"]).sum() / part["target"].iloc[0] - 1) < 0.01
    assert mixing.targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2.0) == {"a": 20, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}
    odd = mixing.mix_sources(docs, (3, 1, 2), epochs=1.5)
    assert odd.count() == len(ROWS) and mixing.mix_sources(none, (1,)).count() == 0
    assert mixing.take_mix(docs, odd).count() == odd.toPandas()["copies"].sum()


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages with line ends like those that close a record, copies and odd values.
    pages = [(3, "http://a.example/ b", "<p>\r\n\r\nWARC/1.1\r\n\r\n" * 20), (1, None, "é" * 3000), (2, "u", None), (5, "u", ""),
             (9, "v", "é" * 3000), (4, "v", "short"), (6, "v", "short"), (7, "w\r\nx: y", "é" * 3000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest long")
    warc.write_archives(table, str(tmp_path / "new"))
    chunks = warc.read_chunks(spark, str(tmp_path / "new"), chunk_bytes=1000)
    assert chunks.filter("length(data) > 1000").count() == 0
    read = {}
    for r in sorted(chunks.collect(), key=lambda r: r["chunk"]):
        read[r["record_id"]] = read.get(r["record_id"], b"") + r["data"]
    found = {r["page_id"]: r for r in warc.archive_report(chunks).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload) and found[page]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert found[page]["refers_to"] == (1 if page in (7, 9) else None)
        assert read[f"urn:page:{page}"] == (b"" if page in (7, 9) else payload)


def test_archives_have_a_gzip_member_for_each_record(spark, tmp_path):
    import zlib

    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "new"))
    members = 0
    for file in (tmp_path / "new").glob("*.warc.gz"):
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            record = member.decompress(data)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and member.eof
            data, members = member.unused_data, members + 1
    assert members == 50
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.archive_report(warc.read_chunks(spark, str(tmp_path / "none"))).count() == 0


def test_long_lines_are_read_in_bounded_memory(tmp_path):
    import tracemalloc
    import zlib

    size = 200_000_000  # a page of one line
    member = zlib.compressobj(1, wbits=31)
    with open(tmp_path / "long.warc.gz", "wb") as file:
        for part in warc.record_parts(1, "u", b"x" * size, "", None, "1970-01-01T00:00:00Z"):
            file.write(member.compress(part))
        file.write(member.flush())
    tracemalloc.start()
    with open(tmp_path / "long.warc.gz", "rb") as file:
        total = sum(len(row[5]) for row in warc.read_records(warc.unzipped(file), 1 << 20))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == size and most < 20_000_000


def test_shared_passages_against_all_windows(spark, docs, none):
    seen = Counter()
    texts = {r[0]: (r[1] or "").split() for r in ROWS}
    windows = {(i, at): tuple(w[at:at + 50]) for i, w in texts.items() for at in range(len(w) - 49)}
    seen.update(windows.values())
    plain = {(i, k) for (i, at), window in windows.items() if seen[window] > 1 for k in range(at, at + 50)}
    found = passages.shared_passages(docs).collect()
    assert {(r["doc_id"], k) for r in found for k in range(r["start"], r["end"])} == plain and plain
    assert passages.shared_passages(none).count() == 0


def test_shared_passages_around_a_frequent_phrase(spark):
    # Made-up texts: 60 pairs share 50 words, of which the last 40 also stand in 100 other texts.
    phrase, rows = sentence(10, 40), []
    for pair in range(60):
        shared = f"{sentence(100 + pair, 10)} {phrase}"
        rows += [(2 * pair + i, f"{sentence(1000 + 2 * pair + i, 29)} begin{i} {shared} end{i} {sentence(2000 + 2 * pair + i, 30)}") for i in (0, 1)]
    rows += [(1000 + i, f"{sentence(3000 + i, 30)} {phrase} {sentence(4000 + i, 30)}") for i in range(100)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["start"], r["end"], r["other_ids"]) for r in found} == {
        i: (30, 80, [i ^ 1]) for i in range(120)}


def test_fingerprints_and_next_texts(docs, none):
    for blocks in (1, 3):
        found = {r["doc_id"]: r for r in syncmers.fingerprint_edits(docs, blocks).collect()}
        texts = [r[1] or "" for r in ROWS]
        for row, text, after in zip(ROWS, texts, texts[1:] + texts[:1], strict=True):
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert found[row[0]]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[4]["fingerprint"] == found[5]["fingerprint"] != found[6]["fingerprint"]
        assert found[4]["near_next"] == 1 and found[6]["near_next"] == 0 and 0.1 < found[6]["near_edited"] < 1
    assert syncmers.fingerprint_edits(none, 2).count() == 0
    # An anchor doesn't depend on what stands around its passage.
    one, two = (syncmers.anchors(docs.filter(f"doc_id = {i}")).first()["anchors"] for i in (9, 10))
    shared = {(a["position"] - 30, a["hash"]) for a in one} & {(a["position"] - 25, a["hash"]) for a in two}
    assert len(shared) > 5


def test_one_document_of_each_group_is_kept(spark, sf0001):
    import corpus_pipeline

    # Made-up texts: copies, some without a doc_id, and different ones under one doc_id.
    one, two, three, four = (sentence(50 + i, 200) for i in range(4))
    rows = [(None, one), (None, one), (None, two), (7, two), (7, three), (7, three), (9, three), (7, four), (3, four), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, sf0001).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (7, two), (7, three), (3, four), (None, None)], key=str)


def test_pipeline_stages(spark, sf0001, docs, none):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, sf0001).count() > 0
    # Extra columns with the names of the stages' own results keep their values.
    names = ("score", "spans", "redacted", "lang_pred", "fingerprint", "component_id", "row", "key", "copies", "size")
    values = {name: f"own {name}" for name in names}
    extra = docs.drop("start").withColumns({name: F.lit(value) for name, value in values.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (extra, extra.limit(0)):
            found = stage(spark, table, sf0001)
            assert found.columns == extra.columns
            assert all(r[name] == value for r in found.collect() for name, value in values.items())
    pieces = corpus_pipeline.pack_sequences(spark, extra, sf0001).toPandas()
    assert set(pieces["doc_id"]) == {r[0] for r in ROWS} and corpus_pipeline.pack_sequences(spark, none, sf0001).count() == 0


def test_long_words_and_texts_without_spaces():
    from sentencepiece import SentencePieceProcessor

    file, draw = tokenizer_file("piece_bpe_32k.model"), random.Random(12)
    merger, model = token_counts.PieceMerger(file), SentencePieceProcessor(model_file=file)
    texts = [letters * n for letters in ("x", "=", "ab", "the", "aab") for n in (1, 2, 3, 7, 500, 3000)]
    texts += ["".join(draw.choice("etaoinshrdlu0中") for _ in range(9000)), sentence(13, 3000).replace(" ", "")]
    assert token_counts.piece_counts(texts, merger, WordTable(merger.count)) == [len(x) for x in model.encode(texts)]


def test_word_line_and_symbol_counts():
    draw = random.Random(14)
    texts = ["".join(draw.choice(["a", "bc", "é", "#", "*|", " ", " ", "\n", "\n", "\t"]) for _ in range(40)) for _ in range(300)]
    counts = repetition.repetition_counts(texts)
    for text, row in zip(texts, counts.to_dict("records"), strict=True):
        lines = [line for line in text.split("\n") if line.split()]
        assert row["word_chars"] == sum(map(len, text.split())) and row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))


def test_packed_pieces_hold_their_documents_ids(docs):
    import zlib

    from tokenizers import Tokenizer

    same = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {r[0]: np.array(same.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4") for r in ROWS}
    for r in packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect():
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())


def test_rare_languages_keep_their_words(spark):
    rows = [(sentence(i, 300), "en") for i in range(200)] + [("zwölf boxkämpfer jagen viktor quer", "de"), ("über den großen sylter deich", "de")]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict(["Viktor jagt über den Deich", sentence(999, 20)])[0] == ["de", "en"]
