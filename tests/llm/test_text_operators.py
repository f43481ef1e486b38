"""Text operators against brute force, round trips and held-out labels, on small rows made here."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
from datetime import datetime

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe, components, lines, packing, page_text, quality, rollup, seeds, simhash, toxicity, warc
from shoplens.llm.tokens import rank_file

SCHEMA = "doc_id long, text string, lang string, score string"


def made_up_words(count: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(3, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts with odd rows: NULLs, blanks, repeats, one very long line and a column that clashes."""
    story = made_up_words(60, 1)
    changed = story.split()
    changed[30] = "other"
    rows = [
        (1, story, "en", "x"), (2, " ".join(changed), "en", None), (3, story, None, "x"), (3, story, None, "x"),
        (4, None, "en", "x"), (5, "", "en", "x"), (6, " \t\n ", "en", "x"), (None, "one two three", None, None),
        (7, "same line here\nsame line here\n\nown words of seven", "en", "x"), (8, "Same line  here", "en", "x"),
        (9, made_up_words(30_000, 2), "en", "x"), (10, "a b c d e f g h i j\nz b c d e f g h i j\nb c d e f g h i j", "en", "x"),
        (11, "don't  stop<|endoftext|> now 日本 \n x", "en", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoding_equals_the_library(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    definition = bpe.vocabulary(spark)
    encoded = bpe.encode_documents(documents, definition)
    decoded = bpe.decode_documents(encoded.drop("text"), definition).collect()
    assert len(decoded) == documents.count()
    wanted = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in decoded:
        assert row.text == wanted[row.doc_id]
        assert row.token_ids == library.encode(wanted[row.doc_id], add_special_tokens=False).ids


def test_random_pieces_encode_like_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE), "rb") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition.decode()), bpe.BytePairEncoder(definition)
    pieces, r = ["a", "ing", " ", "  ", "\n", "\t", "é", "日本", "'s", "1½", "...", " ", "؀", "😀", "the"], random.Random(3)
    for _ in range(3000):
        text = "".join(r.choices(pieces, k=r.randint(0, 12)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_lines_against_all_pairs(documents):
    rows = {(r.doc_id, r.text) for r in documents.collect()}
    all_lines = [
        (i is None, i or 0, place, set(line.lower().split()))
        for i, text in rows for place, line in enumerate((text or "").split("\n")) if line.split()
    ]
    all_lines.sort(key=lambda x: x[:3])
    kept = set()
    for n, (none, i, place, words) in enumerate(all_lines):
        if not any(len(words & w) >= 0.8 * len(words | w) for *_, w in all_lines[:n]):
            kept.add((none, i, place))
    cleaned = lines.drop_repeated_lines(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == documents.count()
    for row in cleaned.where("doc_id is not null and text is not null").collect():
        original = next(t for i, t in rows if i == row.doc_id)
        wanted = [l for p, l in enumerate(original.split("\n")) if not l.split() or (False, row.doc_id, p) in kept]
        assert row.text == "\n".join(wanted)
    assert cleaned.where("doc_id = 4 and text is null").count() == 1


def test_entries_of_lines_stay_small(spark):
    """A line is entered under several words, so each entry holds few bytes; ``h2`` ends the signature."""
    texts = spark.createDataFrame([(1, "one\ttwo\vthree  four\ffive\rsix"), (2, "six five four three two one")], "doc_id long, text string")
    distinct = lines.distinct_lines(texts, "line")
    entries = lines.prefix_words(distinct, lines.word_ranks(texts), 0.8, parts=2)
    assert entries.columns == ["h1", "n", "bits0", "bits1", "at", "word"]
    h2 = {row.h1: row.h2 for row in distinct.collect()}
    rows = entries.collect()
    assert len(rows) == 4 and len({row.word for row in rows}) == 2
    for row in rows:
        assert row.n == 6 and 0 <= row.word < 2**32 and row.bits1 & lines.H2_MASK == h2[row.h1]


@pytest.mark.parametrize("paired_points", [4096, 0])
def test_fingerprint_links_against_all_pairs(spark, paired_points):
    r = random.Random(5)
    centres = [r.getrandbits(63) for _ in range(12)]
    points = sorted({c ^ sum(1 << b for b in r.sample(range(63), k=r.randint(0, 5))) for c in centres for _ in range(12)})
    frame = spark.createDataFrame([(p,) for p in points], "bits long")
    found = components.smallest_reachable(simhash.close_links(frame, 4, paired_points)).collect()
    close = [(a, b) for a, b in itertools.combinations(points, 2) if (a ^ b).bit_count() <= 4]
    root = {p: p for p in points}
    while any(root[a] != root[b] for a, b in close):
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    got = {p: p for p in points} | {row.node: row.root for row in found}
    assert got == root


def test_fingerprints_against_counting_bit_by_bit():
    for text in ("", " \t", "One", "a b c", "A b\x0bC d É", made_up_words(simhash.SUMMED + 500, 3)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == wanted


def test_near_duplicates_of_odd_rows(documents):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert {(1, 1), (3, 1), (4, 4), (5, 4), (6, 4)} <= groups
    kept = simhash.keep_first_documents(documents)
    assert kept.columns == documents.columns
    assert [r.doc_id for r in kept.where("doc_id in (1, 3, 4, 5, 6)").orderBy("doc_id").collect()] == [1, 4]


def test_benchmark_passages_with_replaced_words(spark, documents):
    passage = made_up_words(30, 7).split()
    replaced = [w if i % 9 else "changed" for i, w in enumerate(passage)]
    rows = [(20, made_up_words(50, 8) + " " + " ".join(replaced) + " end"), (21, made_up_words(90, 9)), (22, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: (r.contaminated, r.item_ids) for r in seeds.leaked_items(docs, items).collect()}
    assert found == {20: (True, [1]), 21: (False, []), 22: (False, [])}
    assert {r.doc_id for r in seeds.decontaminate(docs, items).collect()} == {21, 22}
    in_blocks = seeds.benchmark_overlaps(docs, items, broadcast_seeds=20)
    assert in_blocks.count() == 1


def test_every_placement_of_replaced_words_is_found(spark):
    rows, items = [], []
    for size, replaced in [(7, 1), (8, 1), (9, 1), (10, 1), (11, 1), (12, 1), (13, 2)]:
        words = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        for count in (replaced, replaced + 1):
            for places in itertools.combinations(range(size), count):
                text = " ".join("other" if i in places else w for i, w in enumerate(words))
                rows.append((size, count == replaced, f"{text} {'-'.join(map(str, places))}"))
    docs = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in seeds.leaked_items(docs, benchmark).collect()}
    assert found == {i: [size] if common else [] for i, (size, common, _) in enumerate(rows)}


def test_short_benchmark_items_are_found_word_for_word(spark):
    words = made_up_words(40, 10).split()
    items = [(n, " ".join(words[:n])) for n in range(1, 10)]
    # The n-th document has the first n words in a row, at its start, inside or at its end.
    rows = [(n, " ".join(["before"] * (n % 3) + words[:n] + ["after"] * (n % 2))) for n in range(1, 10)]
    rows.append((20, " ".join(words[4:0:-1])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, "")], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in seeds.leaked_items(docs, benchmark).collect()}
    assert all(set(range(1, n + 1)) <= set(found[n]) for n in range(1, 10))
    assert all(max(found[n]) == n for n in range(1, 6)) and found[20] == []


def test_packing_is_lossless(spark, documents):
    packed = packing.pack_documents(documents, rank_file(spark), length=64, block_tokens=500, padding=-1).collect()
    encoder = bpe.built(packing.RankEncoder, rank_file(spark))
    pieces: dict = {}
    for row in packed:
        ids, positions = np.frombuffer(row.token_ids, np.int32), np.frombuffer(row.positions, np.int32)
        assert len(ids) == 64 and row.cumulative_lengths[-1] == row.n_tokens and (ids[row.n_tokens :] == -1).all()
        for doc, at, a, b in zip(row.doc_ids, row.doc_starts, row.cumulative_lengths, row.cumulative_lengths[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, []).append((at, ids[a:b].tolist()))
    for row in documents.distinct().collect():
        copies = 2 if row.doc_id == 3 else 1
        wanted = np.frombuffer(encoder.encode_plain(row.text or ""), np.int32).tolist()
        assert sum(len(ids) for _, ids in pieces[row.doc_id]) == copies * len(wanted)
        assert [t for _, ids in sorted(pieces[row.doc_id])[::copies] for t in ids] == wanted


def test_packed_corpus_is_read_back_from_its_files(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    stored = packing.pack_corpus(spark, str(tmp_path))
    assert stored.inputFiles()
    encoder = bpe.built(packing.RankEncoder, rank_file(spark))
    wanted = sum(len(encoder.encode_plain(r.text or "")) // 4 for r in documents.collect())
    rows = stored.collect()
    assert sum(r.n_tokens for r in rows) == wanted
    assert {len(r.token_ids) for r in rows} == {len(r.positions) for r in rows} == {4 * packing.SEQUENCE_LENGTH}


def test_best_fit_takes_the_fullest_sequence():
    sizes = [random.Random(4).randint(0, 50) for _ in range(300)]
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(50 - size)
    packed = packing.best_fit(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in p) for p in packed) == sorted(rooms)


def test_token_totals_follow_changes(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None)], schema)
    second = spark.createDataFrame([("a", "en", "v1", "delete", 5, None), ("a", "en", "v1", "revise", 12, 10)], schema)
    totals = rollup.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    assert totals.commit("one", first) and totals.commit("two", second) and not totals.commit("two", second)
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 12), (None, None, "v1", 1, 0)}


def test_archives_keep_pages_and_order(spark, tmp_path):
    body = "<p>\r\n\r\nWARC/1.1\r\n日本</p>"
    rows = [(1, "http://b.example/x", body), (2, "http://a.example/", body), (3, None, None), (4, "http://b.example/x", ""), (5, "http://b.example/a\nb", "z"), (5, "http://b.example/a\nb", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "archives"))
    merged = warc.capture_histories(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    assert [(r.url_key, r.page_id) for r in merged] == sorted((r.url_key, r.page_id) for r in merged)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in merged}
    size = len(body.encode())
    assert len(merged) == 6 and found == {
        1: ("revisit", 2, size), 2: ("response", None, size), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 1),
    }


def test_archives_of_dated_pages(spark, tmp_path):
    rows = [(1, "http://a.example/", "x", datetime(2024, 1, 31, 9, 30)), (2, "http://a.example/", "é", None)]
    for kind in ("timestamp_ntz", "timestamp"):
        pages = spark.createDataFrame(rows, f"page_id long, url string, html string, captured_at {kind}")
        warc.write_archives(pages, str(tmp_path / kind))
        found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / kind)).collect()}
        assert re.fullmatch(r"2024-01-31T\d\d:30:00Z", found[1].captured_at) and found[2].captured_at == warc.NO_TIME
        assert found[2].payload_digest == base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()


def test_merging_sorted_runs():
    r = random.Random(6)
    for count in (0, 1, 2, 5, 9):
        runs = [sorted(r.choices(range(50), k=r.randint(0, 20))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(itertools.chain(*runs))


def test_quality_counts():
    text = "a b c d e\nx # $\na b c d e\n\n\na b c d e f"
    assert quality.rule_counts(text) == (19, 19, 2, 1, 15)
    assert quality.rule_counts("") == (0, 0, 0, 0, 0)


def test_quality_verdicts(spark, documents):
    labels = spark.createDataFrame([(1, 1), (9, 1), (None, 1)], "doc_id long, quality int")
    rated = quality.score_quality(documents, quality.fit_ratios(documents, labels))
    found = {r.doc_id: r for r in rated.collect()}
    assert found[1].kept and found[9].kept and not found[4].kept and found[4].base_failed
    unlabelled = quality.score_quality(documents, quality.fit_ratios(documents, labels.limit(0)))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_toxicity_is_learnt(spark):
    # Invented insults stand for toxic words.
    r = random.Random(8)
    rows = [(i, made_up_words(40, i) + (r.choice([" grobnak ", " Zurlik, "]) if i % 4 == 0 else " ") + "end", int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    rated = toxicity.score_toxicity(table, model).where(toxicity.held_out(F.col("doc_id")))
    assert rated.where("predicted = toxic").count() >= 0.95 * rated.count()
    empty = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert {r.predicted for r in toxicity.score_toxicity(empty, model).collect()} == {0}
    untaught = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(table, untaught).where("predicted = 1").isEmpty()


def test_page_text(spark):
    labeller = page_text.trained_labeller()
    examples, wanted = page_text.labelled_examples(200, seed=77)
    right = [((p >= 0.5) == (w > 0.5)).mean() for p, w in zip(labeller.probabilities(examples), wanted, strict=True)]
    assert np.mean(right) > 0.95
    page = (
        "<nav><a href='/'>Home</a></nav><div class='cookie notice'>We use cookies.</div><article><h1>A &amp; B</h1>"
        "<p>First   words<br>of it.<p>Second.<script>no()</script></article><div class='comments'><p>I disagree.</p></div><footer>End</footer>"
    )
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None)], "page_id long, html string, text string")
    found = page_text.extract_text(pages, spark.sparkContext.broadcast(labeller)).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [(1, "A & B\nFirst words of it.\nSecond.", 32), (2, "", 0)]


def test_a_very_long_page_does_not_widen_the_others():
    labeller, r = page_text.trained_labeller(), np.random.default_rng(1)
    pages = [r.random((size, page_text.WIDTH), dtype=np.float32) for size in [5_000, *[3] * 150]]
    tracemalloc.start()
    together = labeller.probabilities(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 2**20
    assert all(np.allclose(a, labeller.probabilities([b])[0], atol=1e-5) for a, b in zip(together, pages, strict=True))


@pytest.mark.parametrize("tag", ["div", "p"])
def test_page_parts_are_told_by_their_words(tag):
    # Invented sentences: two of an article, then a notice, an advert and a comment in the same plain tags.
    texts = [
        ("The river runs through the old town and drove its mills for many years.", "In spring the farmers bring their sheep down from the hills.",
         "Our site uses cookies, please accept them to continue browsing.", "Order today and get free shipping with this offer.", "Thanks for this great post, I agree with the author."),
        ("Der Fluss fließt durch die alte Stadt und trieb viele Jahre lang Mühlen an.", "Im Frühling bringen die Bauern ihre Schafe von den Hügeln.",
         "Unsere Seite verwendet Cookies, bitte akzeptieren Sie die Nutzung.", "Heute bestellen und mit diesem Angebot jetzt sparen.", "Danke für den tollen Beitrag, ich stimme dem Autor zu."),
        ("El río cruza la ciudad vieja y durante muchos años movió los molinos.", "En primavera los campesinos bajan sus ovejas de las colinas.",
         "Nuestro sitio usa cookies, acepte su uso para continuar la navegación.", "Compra ahora con envío gratis gracias a esta oferta.", "Gracias por el artículo, estoy de acuerdo con el autor."),
    ]
    pages, wanted = [], []
    for first, second, *others in texts:
        for other in others:
            for order in ([other, first, second], [first, other, second], [first, second, other]):
                inside = "".join(f"<{tag}>{text}</{tag}>" for text in order)
                pages.append(f"<nav><a href='/'>Home</a></nav><div><h1>Old mills</h1>{inside}</div><footer>End</footer>")
                wanted.append(f"Old mills\n{first}\n{second}")
    assert page_text.main_texts(pages, page_text.trained_labeller()) == wanted


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert seeds.leaked_items(documents, items).where("contaminated").count() == 0
    assert packing.pack_documents(none, rank_file(spark)).count() == 0
