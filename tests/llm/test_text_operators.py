"""Each operator on small made-up rows against a plain computation."""

import os
import re
import sys
import zlib

import numpy as np
import pytest

from feedlake.llm import decontamination, lines, packing, private, repeats, tokens

ODD_TEXTS = [None, "", " ", "\n\n", "a", "x" * 70_000, "Grüße, Łódź!\r\nна 日本", "a  b \n c<|endoftext|>  d. e..f,\n\ng's"]


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_common_lines_go_from_every_document(documents):
    shared = "  Shared LINE \t"
    texts = [f"own {i}\n{shared if i % 2 else shared.upper()}\n\nend {i}" for i in range(12)] + ["nine"] * 9 + ODD_TEXTS
    got = rows(lines.drop_common_lines(documents(texts)), "text", "n_lines", "n_dropped")
    for i, t in enumerate(texts):
        kept = [x for x in (t or "").split("\n") if x.strip().lower() != "shared line"]
        assert got[i] == (None if t is None else "\n".join(kept), len((t or "").split("\n")), int(i < 12))


def test_line_index_in_several_passes(documents):
    texts = ["\n".join(f"line {k}" for k in range(j, j + 40)) for j in range(0, 60, 2)]
    common = lines.line_document_counts(documents(texts)).where("n_docs >= 10")
    index = lines.build_index(common, shard_keys=10)
    assert index.count() > 4
    original = lines.build_index
    lines.build_index = lambda counts: original(counts, shard_keys=10)
    try:
        got = rows(lines.drop_common_lines(documents(texts), block_shards=2), "text", "n_dropped")
    finally:
        lines.build_index = original
    counts = {k: sum(f"line {k}" in t.split("\n") for t in texts) for k in range(100)}
    for i, t in enumerate(texts):
        kept = [x for x in t.split("\n") if counts[int(x[5:])] < 10]
        assert got[i] == ("\n".join(kept), 40 - len(kept))


def test_perfect_hash_finds_its_keys_and_no_others():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64))
    made = lines.PerfectHash.build(keys[::2], np.arange(len(keys[::2])) + 1)
    assert sorted(made.slots(keys[::2])) == list(range(len(keys[::2])))
    assert (made.count(keys[::2]) == np.arange(len(keys[::2])) + 1).all()
    assert not made.count(keys[1::2]).any()


@pytest.mark.parametrize("block_bytes", [64 << 20, 600])
def test_benchmark_passages(spark, documents, prose, block_bytes):
    items = [prose(1, 14), prose(2, 10), "short item", None, "?!", prose(1, 14)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [prose(9, 30), f"{prose(3, 5)} {items[0].upper()}. {prose(4, 5)}", items[1].replace(" ", " - "),
             " ".join(items[1].split()[:9]), "a SHORT, item", *ODD_TEXTS]
    got = rows(decontamination.mark_passages(documents(texts), bench, block_bytes=block_bytes), "n_words", "hit_spans", "hit_items")
    plain = {i: (n, [tuple(s) for s in spans], ids) for i, (n, spans, ids) in got.items()}
    assert plain[0] == (30, [], [])
    assert plain[1] == (24, [(5, 19)], ["0", "5"])
    assert plain[2] == (10, [(0, 10)], ["1"])
    assert plain[3] == (9, [], [])
    assert plain[4] == (3, [(1, 3)], ["2"])
    assert plain[5] == plain[6] == (0, [], [])
    assert decontamination.without_passages(documents(texts), bench).count() == len(texts) - 3


def test_items_are_cut_by_tasks_into_blocks(spark, prose, monkeypatch):
    items = [(i % 50, prose(i % 50, 30)) for i in range(60)]
    own_process, cut = os.getpid(), decontamination.item_windows

    def in_tasks_only(text, window):
        assert os.getpid() != own_process
        return cut(text, window)

    monkeypatch.setattr(decontamination, "item_windows", in_tasks_only)
    bench = spark.createDataFrame(items, "item_id long, text string")
    blocks = list(decontamination.pattern_blocks(bench, "item_id", "text", 10, 200_000))
    assert len(blocks) == 4 and all(200 < b.num_rows < 330 for b in blocks)
    held = sorted((p, i) for b in blocks for p, ids in decontamination.owners_of(b).items() for i in ids)
    assert held == sorted((p, str(i)) for i, t in set(items) for p in cut(t.encode(), 10))


def test_token_counts_equal_the_library(documents, prose):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, prose(5, 200), "Word, word. Word.\nWord,\nend ,. it's 3.5, x²."]
    content = tokens.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    got = rows(tokens.count_tokens(documents(texts), content), "n_bytes", "n_tokens")
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_parts_encode_like_whole_texts():
    """Random mixes, made up for the test, of characters that normalizing joins, splits or drops."""
    import random

    from tokenizers import Tokenizer

    some = random.Random(1)
    characters = [*"aBsT'., #\"1_-!?:(\n\t", "é", "e\u0301", "\u0308", "²", "<|endoftext|>", "한", "\u0130", "\u0958", "ß", "ll", "\u200d"]
    texts = ["".join(some.choices(characters, k=some.randint(0, 25))) for _ in range(5000)]
    for name in ["word_bpe_49k.json", "byte_bpe_50k.json"]:
        content = tokens.tokenizer_file(name)
        library, encoded = Tokenizer.from_str(content), tokens.Encoded(content, list, f"test {name}")
        parts = [encoded.parts(t.encode()) for t in texts]
        held = encoded.learn(set().union(*parts))
        for text, own in zip(texts, parts):
            assert sum((held[x] for x in own), []) == library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(documents, prose):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *(prose(i, 1 + i * 7 % 90) for i in range(60)), *[prose(7, 20)] * 50]
    content = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    packed = packing.pack_documents(documents(texts), content, capacity=256).toPandas()
    total = 0
    for i, own in packed.sort_values("piece").groupby("doc_id"):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        assert own["start"].tolist() == list(range(0, len(ids), 256))
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[a:a + 256], "<u4").tobytes()) for a in own["start"]]
    by_place = packed.sort_values(["sequence_id", "offset"])
    ends = by_place.groupby("sequence_id")["length"].cumsum()
    assert (ends - by_place["length"] == by_place["offset"]).all() and ends.max() <= 256
    assert packed["doc_id"].nunique() == len(texts)
    gaps: list[int] = []
    for length in sorted(packed["length"], reverse=True):
        fit = min((g for g in gaps if g >= length), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((fit or 256) - length)
    assert -(-total // 256) <= packed["sequence_id"].nunique() == len(gaps)


def test_personal_data_plain_and_disguised(documents):
    # Made-up identifiers; the card number is a public test number.
    texts = ["ann.b@mail.example.com, 10.0.0.255 and 10.0.0.256", "4111 1111 1111 1111 or 4111111111111112; +1 (555) 010-0199",
             "ann (at) example [dot] com", "bob at example dot com", "call plus one five five five zero one zero zero one nine nine",
             "see you at example.com tomorrow", "a@b @c.d x@y.", "４１１１ 1111 1111 1111", None, "1" * 5000 + ".1.1.1"]
    got = rows(private.find_personal_data(documents(texts)), "plain_spans", "all_spans")
    found = {i: tuple([(s.kind, texts[i][s.start:s.end]) for s in spans] for spans in got[i]) for i in got if texts[i]}
    assert found[0][0] == found[0][1] == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255")]
    assert found[1][0] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    assert found[2] == ([], [("email", texts[2])])
    assert found[3] == ([], [("email", texts[3])])
    assert found[4] == ([], [("phone", texts[4][5:])])
    assert found[5] == found[6] == found[9] == ([], [])
    assert found[7] == ([], [("card", texts[7])])
    assert got[8] == ([], [])


@pytest.mark.parametrize("kind, text", [
    ("email", "bob_at_example.com"), ("email", "bob@example_dot_com"), ("email", "bob @ example.com"), ("email", "bob [at] example.com"),
    ("phone", "+๑ ๕๕๕ ๐๑๐ ๐๑๙๙"), ("phone", "+১ ৫৫৫ ০১০ ০১৯৯"), ("phone", "+①⑤⑤⑤⓪①⓪⓪①⑨⑨"), ("card", "௪௧௧௧ ௧௧௧௧ ௧௧௧௧ ௧௧௧௧"),
    ("card", "𞥔𞥑𞥑𞥑 𞥑𞥑𞥑𞥑 𞥑𞥑𞥑𞥑 𞥑𞥑𞥑𞥑"), ("ip", "១០.០.០.១")])
def test_each_disguise_is_found_alone(kind, text):
    # Made-up identifiers; the card number is a public test number.
    assert private.personal_spans(f"see {text}, ok")[1] == [(kind, 4, 4 + len(text))]


@pytest.mark.parametrize("text, plain, wider", [
    ("john dot smith@example.com", "smith@example.com", "john dot smith@example.com"),
    ("ann@mail.example dot com", "ann@mail.example", "ann@mail.example dot com"),
    ("ann@example.com\u200b", "ann@example.com", "ann@example.com")])
def test_partly_disguised_identifiers_are_marked_whole(text, plain, wider):
    # Made-up addresses.
    spans = [[text[start:end] for _, start, end in found] for found in private.personal_spans(text)]
    assert spans[0] == [plain] and sorted(spans[1]) == sorted({plain, wider})


def test_every_character_that_can_be_rewritten_is_looked_at():
    characters = re.findall("(?s)[^\x00-\x7f]", "".join(map(chr, range(sys.maxunicode + 1))))
    rewritten = {c for c in characters if private.plain_character(re.match("(?s).", c)) != c}
    assert len(rewritten) > 1000 and all(map(private.UNUSUAL.match, rewritten))


def test_email_search_equals_the_pattern():
    text = "a@b.c@d.e x.y@z a@@b.c %@q.r-.s .@. a@b.c.d@e.f"
    assert list(private.emails(text)) == [m.span() for m in private.EMAIL.finditer(text)]


@pytest.mark.parametrize("crowded", [False, True])
def test_repeated_text(documents, prose, monkeypatch, crowded):
    if crowded:  # every trigger counts as crowded, so all phrases and strings are spread
        find = repeats.crowded_triggers
        monkeypatch.setattr(repeats, "crowded_triggers", lambda docs, length: find(docs, length, phrases=1, share=1.0))
    passage = prose(1, 40)
    texts = [f"{prose(2, 30)} {passage} {prose(3, 30)}", f"{prose(4, 10)} {passage}", passage[:49], passage[5:55], "ab" * 400, "ab" * 30,
             prose(5, 300), prose(5, 300)[:700] + "!" + prose(5, 300)[700:], *ODD_TEXTS, None]
    ids = [*range(len(texts) - 2), 3, None]
    got = sorted((str(r.doc_id), bytes(r.kept), [tuple(s) for s in r.removed]) for r in repeats.remove_repeats(documents(texts, ids)).collect())
    data = [(i, (t or "").encode()) for i, t in zip(ids, texts)]
    first: dict = {}
    for i, t in data:
        if i is not None:
            for p in range(len(t) - 49):
                first[t[p:p + 50]] = min(i, first.get(t[p:p + 50], i))
    expected = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 49 if i is not None else 0):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
        expected.append((str(i), bytes(b for b, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    assert got == sorted(expected)


def test_strings_around_a_common_line_are_spread(documents, prose):
    texts = [f"{prose(i, 12)}\nall rights reserved by the authors, of course\n{prose(1000 + i, 12)}" for i in range(300)]
    crowded = repeats.crowded_triggers(documents(texts), 50, phrases=200, share=1.0)
    block = next(repeats.Parser(50).blocks(range(300), [t.encode() for t in texts]))
    common, n = np.unique(block.trigger, return_counts=True)
    assert len(crowded) and crowded.tolist() == common[n >= 200].tolist()
    own = block.trigger == crowded[0]
    to = repeats.addresses(block.trigger, block.content, crowded, 10)
    assert np.bincount(to[own], minlength=10).max() < 60
    assert all(len(set(to[block.trigger == t])) == 1 for t in common[n < 200][:100])


def test_empty_tables(spark, documents):
    none = documents([])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert lines.drop_common_lines(none).count() == 0
    assert decontamination.mark_passages(none, bench).count() == 0
    assert decontamination.without_passages(documents(["a"]), bench).count() == 1
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, tokens.tokenizer_file("word_bpe_49k.json")).count() == 0
