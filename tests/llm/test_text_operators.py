"""The text operators on small tables that the tests make up, odd rows included.

All names, numbers, addresses and credentials below are invented.
"""

from __future__ import annotations

import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporia.llm import grammar, main_text, packing, token_counts, toxicity
from emporia.llm import fingerprints as fp
from emporia.llm.common import BATCH_BYTES
from emporia.llm.components import components
from emporia.llm.decontamination import find_benchmark_items
from emporia.llm.near_duplicates import near_duplicates
from emporia.llm.neighbours import with_following
from emporia.llm.tokens import WordEncoder, encoder, vocabulary_path

SCHEMA = "doc_id long, text string, node string, id string"  # two columns with clashing names


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in texts], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


ODD = [(None, "no id here"), (1, None), (2, ""), (3, " \n "), (4, "word"), (5, "word"), (5, "word"), (6, "É1 <|endoftext|> ǰ" * 3),
       (7, "x" * 5000), (8, prose(8, 30_000))]


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_groups(rows):
    sets = {key: shingles(text) for key, text in rows if key is not None}
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_long_texts_reach_python_in_small_batches(spark):
    long_texts = spark.range(0, 300, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text"))
    packing.pack(long_texts)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    seen = long_texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(row.n for row in seen) == 300
    assert max(row.size for row in seen) < 2 * BATCH_BYTES


def test_near_duplicates_equal_brute_force(spark):
    rows = list(ODD[:9])
    rng = random.Random(1)
    for family in range(6):
        words = prose(family, 120).split()
        for copy in range(12):  # copies drift away from the first
            rows.append((100 * (family + 1) + copy, " ".join(words)))
            words[rng.randrange(120)] = f"edit{copy}"
    result = near_duplicates(table(spark, rows)).collect()
    assert len(result) == len(rows)
    expected = brute_force_groups(rows)
    for row in result:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == expected[row.doc_id]
        assert row.kept == (row.doc_id == row.component_id)


def test_near_duplicates_among_many_that_share_a_passage(spark):
    def text(*own):
        return " ".join([passage, *(f"{k}-{place}" for place, k in enumerate(own))])

    # The passage is 0.743 of two documents' shingles, with three more words it is 0.768.
    passage = prose(0, 160)
    rows = [(k, text(*[k] * 27)) for k in range(1000)]
    rows += [(1000 + k, text(*[k] * 3, *[1000 + k] * 24)) for k in range(0, 1000, 100)]
    found = {row.doc_id: row.component_id for row in near_duplicates(table(spark, rows)).collect()}
    assert found == {key: key % 1000 for key, _ in rows}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 101)], "a long, b long")
    found = {row.node: row.root for row in components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def whole_ids(text):
    ids = encoder(vocabulary_path()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], np.uint32).tobytes()


@pytest.mark.parametrize("rows", [ODD, []])
def test_packed_pieces_restore_every_document(spark, rows):
    pieces = packing.pack(table(spark, rows)).collect()
    documents, sequences = {}, {}
    for piece in pieces:
        documents.setdefault(piece.doc_id, []).append((piece.start, bytes(piece.ids)))
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, len(piece.ids) // 4))
    for key, text in rows:
        if key != 5:  # this id is repeated
            assert b"".join(ids for _, ids in sorted(documents[key])) == whole_ids(text)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= packing.CAPACITY


def test_packing_leaves_no_words_in_the_workers(spark):
    """Workers serve later stages too, which need the memory."""
    path = vocabulary_path()
    packing.pack(table(spark, [(k, prose(k, 50)) for k in range(40)])).collect()
    kept = F.udf(lambda _: len(encoder(path)), "long")
    assert spark.range(0, 64, 1, 16).select(kept("id").alias("n")).agg(F.max("n")).first()[0] == 0


@pytest.mark.parametrize("rows", [ODD, []])
def test_stored_ids_make_a_round_trip(spark, scratch_dir, rows):
    grammar.write_shards(table(spark, rows), f"{scratch_dir}/shards", shard_tokens=2000)
    read = grammar.read_shards(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    assert [row.doc_id for row in read] == [key for key, _ in rows]
    assert [bytes(row.ids) for row in read] == [whole_ids(text) for _, text in rows]
    assert [row.start for row in read] == [sum(len(r.ids) // 4 for r in read[:k]) for k in range(len(read))]


def test_many_texts_get_the_ids_of_each_and_a_word_is_looked_up_once(monkeypatch):
    texts = [text for _, text in ODD] + ["Don't stop.'s 2024-05,x9 (a)b", "élan*** ÉLAN, a×b Ωσς.", "e\u0301 a\u00a0b\tc", " a\n"]
    words, seen = WordEncoder(vocabulary_path()), []
    assert [ids + b"\1\0\0\0" for ids in words.encode_all(texts)] == [whole_ids(text) for text in texts]
    assert words.encode_all([]) == [] and words.encode_all([None, ""]) == [b"", b""]
    monkeypatch.setattr(WordEncoder, "__getitem__", lambda self, word: seen.append(word) or self.get(word))
    words.encode_all(["a word, a word", "word"] * 50)
    assert sorted(seen) == [b",", b"a", b"word"]


def test_a_grammar_leaves_no_frequent_pair():
    ids = np.random.default_rng(5).zipf(1.3, 60_000) % 5000
    rules, symbols = grammar.build_grammar(ids, np.arange(len(ids)) == len(ids) - 1)
    _, counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    assert counts.max() < grammar.MIN_COUNT
    assert (grammar.decode(symbols.astype(np.uint32), rules.astype(np.uint32), grammar.expansion_lengths(rules)) == ids).all()


def test_any_range_of_a_shard_can_be_decoded():
    ids = np.array([1, 2, 3, 1, 2, 3, 4] * 300, np.uint32)
    rules, symbols = grammar.build_grammar(ids, np.arange(len(ids)) == len(ids) - 1)
    assert len(symbols) < len(ids) / 10
    shard = {name: value.astype(np.uint32).tobytes() for name, value in
             (("rules", rules), ("symbols", symbols), ("expansions", grammar.expansion_lengths(rules)))}
    for start, stop in ((0, 1), (5, 900), (2099, 2100), (0, 2100)):
        assert grammar.decode_range(shard, start, stop).tolist() == ids[start:stop].tolist()


def test_counts_after_edits_equal_a_full_count():
    rng, words = random.Random(3), encoder(vocabulary_path())

    def count(text):
        return len(words.encode(text)) // 4

    for seed in range(60):
        text = prose(seed, rng.randint(0, 400))
        tree = token_counts.SegmentTree.of(text, count)
        for _ in range(5):
            start = rng.randint(0, len(text))
            stop = min(len(text), start + rng.choice([0, 1, 30, 700]))
            new = rng.choice(["", "a", " ", "some new words ", prose(seed, 90)])
            expected = text[:start] + new + text[stop:]
            text, _ = tree.edit(text, (start, stop, new), count)
            assert text == expected
            assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_toxicity_on_held_out_rows(spark):
    rows = [(k, prose(k, 60) + (" you utter nincompoop" if k % 4 == 0 else "")) for k in range(400)]
    docs = table(spark, rows + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs.limit(1), unlabelled).first().score == 0.5


def test_main_text_leaves_everything_else_out(spark):
    article = "<h1>Title</h1><p>First &amp; <b>b</b>old\n words<p>Second part of the story goes on here"
    page = ("<head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We track</div>"
            "<{0}>" + article + "<div class=ad>Buy</div></p></{0}><div id='comments'><p>Nice post</p></div><footer>c</footer></body>")
    pages = [(1, "u", page.replace("{0}", "article")), (2, "u", page.replace("{0}", "div")), (3, None, None), (4, "u", "<p"), (5, "u", "")]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = "Title First & bold words Second part of the story goes on here"
    assert [row.text for row in found] == [text, text, "", "<p", ""]


def test_main_text_keeps_an_article_in_any_wrapper():
    article = ("<h1>Title</h1><p>First part of a story</p><figure><img><figcaption>A caption</figcaption></figure>"
               "<p class='share-price'>Shares rose by two</p><div class='ad'>Buy now</div><p>Second part of the story</p>")
    text = "Title First part of a story A caption Shares rose by two Second part of the story"
    menu = "<div><ul><li><a>Home</a></li><li><a>About us</a></li></ul></div>"  # nothing announces it
    after = "<section id=comments><article class=comment><p>Nice post, and long enough</p></article></section>"
    labelled = f"<nav>{'<ul><li><a>Home</a></li></ul>' * 50}</nav><article>{article}</article>"
    learned = main_text.tag_weights(main_text.tag_counts(labelled))
    for wrapper in ("article", "div", "div class='layout has-sidebar'", "div class=no-comments", "div id=search-engines", "form", "div class=sidebar"):
        page = f"<body>{menu}<{wrapper}>{article}</{wrapper.split()[0]}>{after}</body>"
        assert main_text.main_text(page, learned) == text, wrapper


def test_main_text_of_repeated_pages_and_of_an_empty_table(spark):
    schema = "page_id long, url string, html string, id string"
    rows = spark.createDataFrame([(1, "u", "<p>One &lt; two", "x")] * 2, schema)
    assert [tuple(row) for row in main_text.extract_main_text(rows).collect()] == [(1, "u", "One < two")] * 2
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves the station at 12 and drives 40 km until it meets Carol who waited since 12 with her dog"
    docs = [(1, f"{prose(1, 50)} {item} {prose(2, 50)}"), (2, item.replace("12", "9").replace("40 km", "75 miles").replace("Carol", "Dave")),
            (3, prose(3, 200)), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "lonely item")], "item_id long, text string")
    found = find_benchmark_items(table(spark, docs), items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 7), (2, 7)]
    assert find_benchmark_items(table(spark, []), items).count() == 0


def test_benchmark_items_beside_variants_of_themselves(spark):
    item = "A train leaves the station at 12 and drives 40 km until it meets Carol who waited since 12 with her dog"
    variants = [item.replace("12", a).replace("40 km", b).replace("Carol", c)
                for a, b, c in (("9", "75 miles", "Dave"), ("3", "8 feet", "Erin"))]
    docs = [(1, ". ".join([item, *variants])), (2, f"{variants[0]}. {prose(1, 9)} {item}")]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {row.doc_id: row.slot_share for row in find_benchmark_items(table(spark, docs), items).collect()}
    assert found[1] == found[2] == 1


def test_benchmark_items_with_other_names_at_sentence_starts(spark):
    item = ("Maria buys 3 books for 12 dollars each. Maria then sells 2 of them to Peter. "
            "How much money did Maria spend in total?")
    docs = [(1, item.replace("Maria", "Tom").replace("12", "15")), (2, item), (3, item.lower().replace("maria", "Maria").replace("peter", "Peter"))]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {row.doc_id: row.found_share for row in find_benchmark_items(table(spark, docs), items).collect()}
    assert found == {1: 1, 2: 1, 3: 1}


def test_benchmark_items_of_few_words_keep_their_own_values(spark):
    sheet = " ".join(str(n * 37 % 1000) for n in range(400))
    texts = {7: "Paris", 8: "12 + 35 = 47", 9: sheet, 10: "Solve 3 + 4", 11: "two words"}
    docs = {1: "We met Anna in London, near the river.", 2: "Sums: 1 + 2 = 3 and 50 + 7 = 57", 3: "In paris it rained", 4: "He wrote 12 + 35 = 47 again",
            5: " ".join(str(n % 10) for n in range(8000)), 6: f"Table: {sheet}", 12: "Solve 5 + 6", 13: "solve 3 + 4!", 14: "Two words"}

    def words(text):
        return re.findall(r"\w+", text.lower())

    def holds(text, item):
        own, wanted = words(text), words(item)
        width = min(5, len(wanted))
        windows = {tuple(wanted[k : k + width]) for k in range(len(wanted) - width + 1)}
        return len(windows & {tuple(own[k : k + width]) for k in range(len(own) - width + 1)}) >= 0.75 * len(windows)

    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    found = find_benchmark_items(table(spark, list(docs.items())), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(
        (doc, item) for doc, text in docs.items() for item, asked in texts.items() if holds(text, asked))


def test_copies_do_not_hide_an_edited_text(spark):
    hot, other = prose(1, 300), prose(2, 300)
    docs = table(spark, [(k, hot) for k in range(20)] + [(k, prose(k, 300)) for k in range(20, 60)])
    known = fp.lexicon(docs)
    edited = " ".join([*hot.split()[:200], *other.split()[:100]])
    pair = spark.createDataFrame([(hot, edited)], "one string, other string")
    assert pair.select(fp.likeness(fp.fingerprint(F.col("one"), known), fp.fingerprint(F.col("other"), known))).first()[0] > 0.2


def test_all_documents_stay_without_toxicity_labels(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = table(spark, ODD)
    assert corpus_pipeline.drop_toxic(spark, docs, scratch_dir).count() == len(ODD)


def test_fingerprints(spark):
    rows = [(k, prose(k, 300)) for k in range(20, 60)]
    near = rows[0][1].rsplit(" ", 20)[0]
    docs = fp.fingerprints(table(spark, [*ODD, *rows, (90, near), (91, rows[1][1])]))
    found = {row.doc_id: row.fingerprint for row in docs.collect()}
    same = [a == b for a, b in zip(found[20], found[90], strict=True)]
    assert found[21] == found[91] and sum(same) >= 10
    assert found[1] == found[2] == found[3] == [] and found[4] == found[5]


def test_following_row(spark):
    rows = spark.createDataFrame([(k * k, str(k)) for k in range(500)], "k long, v string").repartition(7)
    found = {row.k: row.following.v for row in with_following(rows, "k", ["v"]).collect()}
    assert found == {k * k: str(k - 1 if k else 499) for k in range(500)}
    assert with_following(rows.where("k = 4"), "k", ["v"]).where(F.col("following.v") == F.col("v")).count() == 1
    assert with_following(rows.limit(0), "k", ["v"]).count() == 0
