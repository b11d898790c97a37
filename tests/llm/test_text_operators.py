"""Line removal, benchmark search, encoding, language, resampling and quality on small made-up texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from quaystone.llm import words
from quaystone.llm.decontamination import common_subsequence, find_contamination
from quaystone.llm.language import identify_languages, language_prototypes
from quaystone.llm.lines import remove_repeated_lines
from quaystone.llm.pieces import PieceEncoder, encode_documents
from quaystone.llm.quality import quality_verdicts
from quaystone.llm.resampling import kth_largest, mark_targets, resample
from quaystone.llm.words import text_block, word_bounds, word_hashes

ODD = {1: None, 2: "", 3: " \n\t ", 4: "  two  spaces ", 5: "ﬁ ▁x ①\n\né", 6: "a" * 30_000, 7: "tail  "}


def test_repeated_passages_stay_once(table, prose):
    a, b, c, d = (prose(i, 8) for i in range(4))
    long = prose(9, 60)
    texts = {1: "\n".join((a, b, c, d)), 2: "\n".join(("own", a, b, c, "end")), 3: f"{a}\n{b}", 4: f"new\n{long}\nlast",
             5: f"{long}\nmore", 6: None, 7: "", 8: "\n".join((a, b, c, d))}
    out = remove_repeated_lines(table(texts))
    rows = {r.doc_id: r for r in out.collect()}
    assert {i: r.text for i, r in rows.items()} == texts | {2: "own\nend", 5: "more", 8: ""}
    assert rows[2].lines_removed == 3 and rows[1].lines_removed == 0
    assert all((r.row, r.lines) == ("kept as it is", 7) for r in rows.values())
    assert remove_repeated_lines(table([])).collect() == []


def test_rows_that_share_an_id_but_not_their_text(table, prose):
    shared, own = "\n".join(prose(i, 8) for i in range(3)), "\n".join(prose(i, 8) for i in range(10, 16))
    rows = [(1, shared), (2, f"{own}\n{shared}"), (2, shared), (2, None), (2, "short"), (None, shared)]
    found = remove_repeated_lines(table(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted(
        [(1, shared), (2, own), (2, ""), (2, ""), (2, "short"), (0, shared)])


def test_long_blocks_hash_like_short_ones(monkeypatch):
    texts = pa.array([" ".join(f"w{i % 977}" for i in range(5000)), "", "x" * 3000, "end of it"])
    block, offsets = text_block(texts)
    starts, ends, _ = word_bounds(block, offsets)
    whole = word_hashes(block, starts, ends)
    monkeypatch.setattr(words, "PIECE_BYTES", 1000)
    assert (word_hashes(block, starts, ends) == whole).all()


def test_a_passage_inside_paragraphs_goes_at_any_offset(table, prose):
    shared = prose(9, 100)
    texts = {1: f"{prose(1, 40)} {shared} {prose(2, 30)}"}
    texts |= {i: f"{prose(10 + i, 30 + i)} {shared} {prose(60 + i, 35)}" for i in range(2, 27)}
    texts |= {30: f"{prose(3, 31)} {'again ' * 90}", 31: f"{prose(4, 38)} {'again ' * 80}"}
    rows = {r.doc_id: r.text for r in remove_repeated_lines(table(texts)).collect()}
    assert rows[1] == texts[1]
    for i in range(2, 27):
        assert len(set(rows[i].split()) & set(shared.split())) < 50
        assert rows[i].startswith(prose(10 + i, 30 + i)) and rows[i].endswith(prose(60 + i, 35))
    assert rows[31].startswith(prose(4, 38)) and rows[31].count("again") < 50


def test_benchmark_items_are_found_when_words_change(spark, table, prose):
    items = {i: prose(200 + i, 30) for i in range(6)}
    changed = items[1].split()
    changed[4], changed[15] = "other", "words"
    texts = {i: prose(i, 300) for i in range(40)}
    texts[50] = f"{prose(60, 70)} {items[0].upper()}, {prose(61, 90)}"
    texts[51] = f"{prose(62, 33)} {' '.join(changed)} {prose(63, 5)}"
    texts |= {52: None, 53: "", 54: items[2]}
    benchmark = spark.createDataFrame([*items.items(), (7, None), (8, "")], "item_id long, text string")
    rows = find_contamination(table(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(50, 0), (51, 1), (54, 2)}
    assert find_contamination(table(texts), benchmark.where("item_id > 6")).collect() == []
    assert find_contamination(table([]), benchmark).collect() == []


def test_the_latent_space_follows_from_all_documents(spark, table, prose):
    benchmark = spark.createDataFrame([(i, prose(200 + i, 30, 300)) for i in range(8)], "item_id long, text string")
    texts = [prose(i, 40, 300) for i in range(4500)] + [f"{prose(9000 + i, 20, 300)} {prose(200 + i, 30, 300)}" for i in range(8)]
    found = []
    for first in (0, 1_000_000):  # the same texts under other ids
        rows = find_contamination(table({first + i: t for i, t in enumerate(texts)}), benchmark).collect()
        found.append({(r.doc_id - first, r.item_id): r.cosine for r in rows})
    assert len(found[0]) >= 8 and found[0] == pytest.approx(found[1], abs=1e-4)


def test_only_a_given_answer_must_be_there(spark, table, prose):
    item, other = prose(300, 24), " ".join(f"plain{i}" for i in range(6))
    texts = {i: prose(i, 300) for i in range(40)} | {50: f"{prose(60, 70)} {item} {other} {prose(61, 90)}"}
    text = f"{item} rare1 rare2 rare3 rare4 rare5 rare6"
    benchmark = spark.createDataFrame([(0, text, None), (1, text, "rare1 rare2"), (2, text, "plain1")],
                                      "item_id long, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(table(texts), benchmark).collect()} == {(50, 0), (50, 2)}
    without = find_contamination(table(texts), benchmark.drop("answer")).collect()
    assert {(r.doc_id, r.item_id) for r in without} == {(50, 0), (50, 1), (50, 2)}


def test_common_subsequence_against_the_usual_table():
    rng = random.Random(5)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row[1:]] if not b else _next_row(row, x, b)
        places: dict[int, int] = {}
        for i, x in enumerate(a):
            places[x] = places.get(x, 0) | 1 << i
        assert common_subsequence(places, len(a), b) == row[-1]


def _next_row(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library_and_pieces_tile_the_text(table, prose, model_path):
    import sentencepiece

    texts = ODD | {20: prose(1, 50), 21: "naïve café\n  indented\n\n日本 😀"}
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = {r.doc_id: r for r in encode_documents(table(texts), model_path).collect()}
    for i, text in texts.items():
        assert rows[i].ids == model.encode(text or "", add_eos=True)
        assert rows[i].decoded == model.decode(rows[i].ids)
        starts, ends = rows[i].piece_starts, rows[i].piece_ends
        assert starts[1:] == ends[:-1] or "▁" in (text or "")
        assert ends[-1] == len((text or "").encode())


def test_whole_text_encoding_gives_the_same_ranges(model_path):
    encoder = PieceEncoder(model_path)
    text = "naïve café and more"
    (quick,) = encoder.encode([text])
    encoder.by_word = False
    (whole,) = encoder.encode([text])
    assert quick[0].tolist() == whole[0].tolist()
    assert quick[2].tolist() == whole[2].tolist()


@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_a_character_map_gives_the_ids_and_ranges_of_the_library(model_path, tmp_path, rule, squeeze):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as parts

    proto = parts.ModelProto.FromString(open(model_path, "rb").read())
    rules = parts.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    path = tmp_path / "mapped.model"
    path.write_bytes(proto.SerializeToString())
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=str(path)), PieceEncoder(str(path))
    rng = random.Random(5)
    signs = ["  ", " ", " ", "ﬁ", "①", "Ａ", "e\u0301", "\u0301", "é", "日本", "ｶﾞ", "½", "\u3000", "\u00a0", "\n", "\t", "▁", "😀",
             "the", "And", "\u200b", "ﷺ", "한", "\u1112\u1161", "ß", "\x00", "\x7f"]
    texts = ["", " ", "   ", " \u3000", "\u200b", *("".join(rng.choices(signs, k=rng.randrange(1, 25))) for _ in range(400))]
    for by_word in (True, False):
        encoder.by_word = by_word
        for text, (ids, starts, ends) in zip(texts, encoder.encode(texts)):
            pieces = library.encode(text, return_type="proto").pieces
            assert ids.tolist() == [*(p.id for p in pieces), library.eos_id()], repr(text)
            for p, start, end in zip(pieces, starts.tolist(), ends.tolist()):
                if not library.is_byte(p.id):  # the library gives a character's bytes no ranges of their own
                    assert (start, end) == (p.begin, p.end), (text, p.piece)


def test_languages_are_told_apart(spark, table):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["éau", "tion", "qu"]}
    rows = [(lang, "".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(80)))
            for lang, parts in sounds.items() for _ in range(20)]
    known = spark.createDataFrame([*rows[::2], (None, "x"), ("aa", None)], "lang string, text string")
    languages, prototypes = language_prototypes(known)
    texts = dict(enumerate(t for _, t in rows[1::2])) | {90: None, 91: "", 92: "12 !?"}
    found = {r.doc_id: r for r in identify_languages(table(texts), languages, prototypes).collect()}
    assert [found[i].lang_pred for i in range(30)] == [lang for lang, _ in rows[1::2]]
    assert {found[i].lang_pred for i in (90, 91, 92)} == {"und"}
    nothing = identify_languages(table({1: "abc"}), *language_prototypes(known.where("false"))).first()
    assert (nothing.lang_pred, nothing.score) == ("und", 0.0)


def test_resampling_prefers_texts_like_the_target(spark, prose):
    rows = [(i, prose(i, 80, 50), i % 2 == 0) for i in range(60)]
    rows += [(100 + i, prose(i, 80, 50).replace("w", "junk"), None) for i in range(20)] + [(200, None, None), (201, "", False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    found = {r.doc_id: r for r in resample(documents, 0.75).collect()}
    assert len(found) == 82 and sum(r.kept for r in found.values()) == 62
    assert sum(found[100 + i].kept for i in range(20)) <= 4
    assert resample(documents.where("false"), 0.5).collect() == []
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 1, 1, 9, 7]], "x double")
    assert [kth_largest(values, "x", k, bins=2) for k in range(1, 7)] == [9, 7, 5, 1, 1, 1]


def test_several_labels_make_one_target(spark):
    # Made-up labels: some repeat, one document is labelled both ways.
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 1, 0), (2, 0, 0), (3, None, 0), (None, 1, 0), (9, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame([(i, "text", 5) for i in range(5)], "doc_id long, text string, quality int")
    marked = mark_targets(documents, labels)
    assert sorted((r.doc_id, r.is_target) for r in marked.collect()) == [(0, None), (1, True), (2, None), (3, None), (4, None)]
    assert mark_targets(documents, labels, most_targets=0).where("is_target").count() == 0


def test_quality_limits_and_outliers(table, prose):
    texts = {i: prose(i, 100) for i in range(300)}
    texts |= {900: None, 901: "", 902: "too short", 903: "again and " * 60, 904: " ".join(f"{w}***" for w in prose(1, 80).split())}
    rows = {r.doc_id: r for r in quality_verdicts(table(texts), least_rows=100).collect()}
    assert {i for i, r in rows.items() if r.base_failed} == {900, 901, 902, 903}
    assert {i for i, r in rows.items() if not r.kept} == {900, 901, 902, 903, 904}
    assert (rows[904].n_symbols, rows[904].n_words) == (240, 80)
    lines = {r.doc_id: r for r in quality_verdicts(table({1: "a b\n\na b\n \na b", 2: "x\ny\nx"})).collect()}
    assert (lines[1].n_dup_lines, lines[1].word_chars, lines[1].n_repeat_words) == (2, 6, 6)
    assert lines[2].n_dup_lines == 1
    assert quality_verdicts(table([])).collect() == []
