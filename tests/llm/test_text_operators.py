"""Text operators against brute force, round trips and planted cases. All texts are made up for the tests."""

import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from lodestar.llm import (byte_bpe, components, fingerprints, html_text, language, mixing, repetition, simhash,
                          substring_dedup, toxicity, warc)
from lodestar.llm.queries import vocabulary

DOCS = "doc_id long, text string, lang string, source string, size long, fingerprint string, score string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "sol", "ve", "ra"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, long and repeated texts, null and repeated ids, and columns named like results."""
    long = prose(1, 30_000)
    rows = [(1, prose(2, 300), "x", "a"), (1, prose(2, 300), "x", "a"), (2, None, None, None), (3, "", "x", "b"),
            (4, " \n\t ", "x", None), (None, prose(3, 60), "x", "a"), (None, None, None, None), (5, long, "x", "b"),
            (6, "ä" * 5000, "x", "b"), (7, prose(2, 300), None, "c"), (7, "two words", "x", "c")]
    return spark.createDataFrame([(*r, 9, "old", "old") for r in rows], DOCS).repartition(3)


OPERATORS = {
    "mix": lambda df: mixing.write_out(mixing.mix_sources(df)),
    "mixed": mixing.mix_sources,
    "language": lambda df: language.with_language(df, language.train(df)),
    "toxicity": lambda df: toxicity.with_toxicity(df, toxicity.train(df.withColumn("toxic", F.lit(0)))),
    "passages": substring_dedup.without_repeated_passages,
    "tokens": lambda df: byte_bpe.decode_tokens(byte_bpe.with_tokens(df, vocabulary()), vocabulary()),
    "edits": fingerprints.compare_with_edits,
    "repetition": repetition.with_repetition_rules,
    "groups": simhash.near_duplicate_groups,
    "one of each": simhash.drop_near_duplicates,
    "pages": lambda df: html_text.with_main_text(df, "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    rows = OPERATORS[name](odd).collect()
    expected = {"mix": None, "one of each": 6}.get(name, odd.count())
    assert expected is None or len(rows) == expected
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(4)
    bases = [rng.getrandbits(64) for _ in range(40)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in bases for _ in range(30)}
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    group = {v: {v} for v in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for limit in (20_000, 3):  # also with crowded buckets split
        found = {r.node: r.component for r in components.connected_components(simhash.near_links(df, 4, limit)).collect()}
        assert all(found.get(v, v) == min(group[v]) for v in signed)


def test_simhash_counts_shingle_bits():
    text = "One two  three\nfour FIVE one two three four five six"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == bits
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest("a b", 42) and simhash.fingerprint(b" \n") == 0


def test_tokens_equal_tiktoken():
    ranks = vocabulary()
    own = byte_bpe.ByteBpe(ranks, memory=100, group_chars=500)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabcdeht  \n\t'é漢🙂12<|>$") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 20_000, "the" * 5000, " " * 999, "<|endoftext|>", ""]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_repeated_passage_is_cut_out_once(spark):
    passage = prose(6, 60)
    docs = [(i, f"{prose(100 + i, 80 + 7 * i)} {passage} {prose(200 + i, 90)}") for i in range(20)] + [(50, prose(7, 300))]
    out = {r.doc_id: r for r in substring_dedup.without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert out[0].text == docs[0][1] and out[50].text == docs[-1][1]
    core = passage[120:240]
    assert all(core not in out[i].text and prose(100 + i, 60) in out[i].text for i in range(1, 20))
    # A word next to the passage that two documents happen to share belongs to it.
    assert all(len(docs[i][1]) - len(out[i].text) <= len(passage) + 25 for i in range(20))


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 400)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(df, shard_words=40_000).toPandas()
    for _, g in out.groupby("source", dropna=False):
        assert g["size"].sum() == g.source_size.iloc[0] and (g.taken <= 2 * g["size"]).all()
        assert abs(g.taken.sum() - g.target.iloc[0]) <= 0.02 * g.target.iloc[0] + 64
    written = mixing.write_out(mixing.mix_sources(df, shard_words=40_000)).select(mixing.word_count("text").alias("n")).toPandas()
    assert written.n.sum() == out.taken.sum()


def test_small_source_keeps_its_target_over_many_shards(spark):
    rows = [(i, prose(i, 200), "big") for i in range(300)] + [(1000 + i, prose(i, 5), "small") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for shard_words in (1 << 23, 1000):
        mixed = mixing.mix_sources(df, shard_words=shard_words).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
        assert all(abs(r.taken - r.target) <= 64 for r in mixed.collect())


def test_apportionment_gives_seats_to_highest_quotients():
    votes = [53_000, 24_000, 23_000, 0, 7]
    for seats in (0, 1, 7, 100, 1001):
        plain = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * plain[i] + 1), -i))
            plain[best] += 1
        assert mixing.apportion(votes, seats) == plain


def test_archive_round_trip_and_lookup(spark):
    big, other = b"<p>" + b"x" * 1500, prose(9, 900).encode()
    pages = [(1, "http://a.example/", big), (2, "http://b.example/", b"small"), (3, None, big), (4, "u", b"small"), (5, "v", None), (6, "w", other)]
    df = spark.createDataFrame(pages, "record long, url string, payload binary").repartition(2)
    index = warc.write_bundles(df, tempfile.mkdtemp(prefix="bundles-"), frame_bytes=1000)
    out = {r.record: r for r in warc.read_records(index).collect()}
    assert len(out) == 6 and {i for i, r in out.items() if r.record_type == "revisit"} == {1} and out[1].refers_to == 3
    for i, _, payload in pages:
        assert out[i].payload_digest == hashlib.sha1(payload or b"").hexdigest() and out[i].payload_bytes == len(payload or b"")
        assert i == 1 or bytes(out[i].payload) == (payload or b"")
    assert warc.read_records(index, task_frames=1).rdd.getNumPartitions() == index.select("bundle", "frame").distinct().count() > 1
    one = warc.read_records(index.filter("record = 6")).collect()
    assert len(one) == 1 and bytes(one[0].payload) == other


def test_language_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(10)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ter", "un", "sch"], "cc": ["ó", "ci", "ja"]}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 5))) for _ in range(80))
    langs = [rng.choice(list(parts)) for _ in range(600)]
    rows = [(i, make(lang) + (" you zorgle zorgles" if i % 7 == 0 else ""), lang, int(i % 7 == 0)) for i, lang in enumerate(langs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learn, test = df.filter("doc_id < 450"), df.filter("doc_id >= 450")
    found = language.with_language(test, language.train(learn)).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98 and found.score.between(0, 1).all()
    scored = toxicity.with_toxicity(test, toxicity.train(learn)).toPandas()
    assert (scored.toxic == scored.predicted).mean() > 0.97 and scored.score.between(0, 1).all()


def test_code_lengths_match_plain_counting():
    """Each byte: with the longest context that knows it, after an escape from every longer one."""
    texts = {"x": b"abracadabra abba", "y": b"banana bandana"}
    trees = language.ContextTrees({name: np.unique(language.grams(t), return_counts=True) for name, t in texts.items()})

    def plain(learnt: bytes, text: bytes) -> float:
        pad, bits = b" " * language.ORDER, 0.0
        learnt, text = pad + learnt, pad + text
        for i in range(language.ORDER, len(text)):
            for order in range(language.ORDER, -1, -1):
                after = Counter(learnt[k] for k in range(language.ORDER, len(learnt)) if learnt[k - order:k] == text[i - order:i])
                if not after:
                    continue
                weight = after.total() + len(after)
                if text[i] in after:
                    bits += np.log2(weight / after[text[i]])
                    break
                bits += np.log2(weight / len(after))
            else:
                bits += 8
        return bits

    for text in (b"abba", b"a banana", b"zz", b"cab abba cab"):
        first = trees.code_lengths(text)
        assert first == pytest.approx([plain(texts["x"], text), plain(texts["y"], text)])
        assert (trees.code_lengths(text) == first).all()  # now from the costs at hand
    assert trees.predict("½ ² Ⅷ 10".encode()) == ("und", 0.0)


def test_labelled_sample(spark):
    docs = spark.createDataFrame([(i, prose(i % 30, 20)) for i in range(60)] + [(60, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 30 = 0) as toxic")
    drawn = toxicity.draw_labelled(docs, labels).toPandas()
    assert sorted(zip(drawn.text, drawn.toxic)) == sorted((prose(i, 20), int(i == 0)) for i in range(30))
    assert 2 < toxicity.draw_labelled(docs, labels, sample_rows=12).count() < 25


def test_repeats_are_cut_from_a_long_text_in_proportion_to_its_length():
    passage = prose(12, 40).encode() + b" "
    rest, spans = substring_dedup.remove_units(passage * 40_000, 100, np.empty(0, np.uint64))
    assert len(rest) < 3 * len(passage) and len(spans) == 1


def test_next_text_over_many_ranges(spark):
    rows = [(i * 7 % 101, prose(i, 5)) for i in range(101)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {r.doc_id: (r.text, r.next_text) for r in fingerprints.with_next_text(df, range_bytes=300).collect()}
    assert found == {i: (texts[i], texts[(i + 1) % 101]) for i in texts}


def test_copies_train_once(spark):
    texts = [prose(i, 20) for i in range(10)]
    df = spark.createDataFrame([(t, "x", 0) for t in texts + texts[:1] * 50], "text string, lang string, toxic int")
    assert language.train(df).levels[0][language.ORDER][1].sum() == sum(map(len, texts))
    assert toxicity.train(df).lexicon.texts.sum() == len(texts)


def test_repetition_counts_equal_brute_force():
    rng = random.Random(11)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "c #", " ", " ", "\n"]) for _ in range(rng.randint(0, 150)))
        words = text.split()
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.strip()]
        got = repetition.measure(text)
        assert (got["n_words"], got["n_repeat_words"], got["n_dup_lines"], got["n_symbols"]) == \
            (len(words), len(inside), len(lines) - len(set(lines)), text.count("#"))


def test_next_text_and_likeness(spark):
    docs = [(i * 3, prose(i, 40 + i % 30)) for i in range(300)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    out = {r.doc_id: r for r in fingerprints.compare_with_edits(df).collect()}
    for (i, t), (_, after) in zip(docs, docs[1:] + docs[:1]):
        q = len(t) // 4
        assert out[i].edited == t[:len(t) - q] + after[:q]
        assert out[i].near_edited > 0.3 and out[i].near_next < 0.2
    same = fingerprints.fingerprint(docs[0][1].encode())
    assert fingerprints.likeness(same, same) == 1 and fingerprints.from_string(fingerprints.to_string(same)) == same


def test_stored_fingerprint_keeps_lengths_of_long_repeats():
    weights = fingerprints.fingerprint(b"a" * 200_000 + prose(1, 50).encode())
    assert max(weights.values()) > 65_535 and fingerprints.from_string(fingerprints.to_string(weights)) == weights


def test_article_is_kept_and_furniture_dropped():
    page = """<html><body><header><h1>Site</h1></header><nav><a>Home</a></nav><article><h2>Title</h2>
    <p>First &amp; longest  paragraph, with much to say; it goes on.<p>Second<br>one, also with things to say.<p>Short.</p>
    <script>var p="</p>"</script></article><div class="comments"><p>I liked it, really, what a thing to read.</p></div>
    <div id="cookie-notice">We use cookies, as you know.</div><footer>&copy; me</footer>"""
    assert html_text.main_blocks(page) == ["Title", "First & longest paragraph, with much to say; it goes on.",
                                           "Second one, also with things to say.", "Short."]


@pytest.mark.parametrize("attributes, kept", [
    ('style="overflow:hidden"', True), ('aria-hidden="false"', True), ('data-id="menu" title="the hidden id=menu"', True),
    ("hidden", False), ('aria-hidden="true"', False), ("data-x='1' CLASS=menu", False)])
def test_only_real_attributes_mark_furniture(attributes, kept):
    page = f"<body><div {attributes}><p>Some words, to be read.</p></div><p>Other words, which are longer, to be read too.</p></body>"
    assert ("Some words, to be read." in html_text.main_blocks(page)) == kept


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><article>{}</article></main><div class=sidebar>{other}</div></div>",
    "<form><div class=top-menu>{other}</div><div class=post>{}</div></form>",
    "<div class='elementor-widget-container'>{}</div><div class='widget'>{other}</div>",
    "<main><div class='x-widget'><article>{}</article></div><div class=comments>{other}{other}{other}{other}</div></main>",
    "<article>{}</article><div class=comments><article>{other}{other}{other}{other}</article></div>"])
def test_wrapper_of_the_article_is_no_furniture(page):
    article = [f"{prose(i, 20)}, and so on." for i in range(4)]
    text = page.format("".join(f"<p>{t}</p>" for t in article), other="<p>Other words, to be left out.</p>" * 2)
    assert html_text.main_blocks(f"<body>{text}<footer>The end, as ever.</footer></body>") == article


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div class=body>{0}</div></article>",
    "<main><h1>Title</h1><div id=a><p>Lead.</p></div><section id=b>{0}</section><section id=c><p>End.</p></section></main>",
    "<div class=post><h1>Title</h1><div class=body>{0}</div></div>",
    "<div class=post><h1>Title</h1><div class=lead><p>{1}</p></div><div class=body>{0}</div></div>"])
def test_parts_beside_the_longest_are_kept(page):
    long, lead = [f"{prose(i, 40)}, and so on." for i in range(6)], f"{prose(9, 40)}, to begin with."
    text = html_text.main_blocks("<body><ul class=top><li><a href=/>Home</a></ul>" + page.format("".join(f"<p>{t}</p>" for t in long), lead))
    short = {"Lead.": "Lead." in page, lead: "{1}" in page}
    assert text == ["Title", *(t for t, there in short.items() if there), *long, *["End."] * ("End." in page)]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=post>{}</div>", "{}"])
def test_linked_headings_and_sources_are_kept(around):
    first, last = f"{prose(1, 40)}, and so on.", f"{prose(2, 40)}, and so forth."
    menu = "<ul class=top><li><a href=/>Home</a><li><a href=/b>Blog</a></ul>"
    page = f"<h1><a href=/t>Title</a></h1><p>{first}</p><h2><a href=#x>Part</a></h2><ol><li><a href=/s>Source</a></ol><p>{last}</p>"
    assert html_text.main_blocks(f"<body>{menu}{around.format(page)}{menu}") == ["Title", first, "Part", "Source", last]


@pytest.mark.parametrize("tag", ["div class=menu data-x='{}'", 'div data-x="{}" class="menu"', "button title='{}'"])
def test_attribute_values_of_any_length(tag):
    name, value = tag.split()[0], "<p>Words in a value.</p></button>" * 5000
    page = f"<article><p>First, to be read.</p><{tag.format(value)}>Menu</{name}><p>Last, to be read.</p></article>"
    assert html_text.main_blocks(page) == ["First, to be read.", "Last, to be read."]


@pytest.mark.parametrize("part, kept", [
    ('<h2 id="related-work">Part</h2>', ["Part"]), ('<h2 id="comments">Part</h2>', ["Part"]),
    ('<section id="search-methods"><h2>Part</h2><p>{0}</p></section>', ["Part", 0]),
    ('<section id="copyright-law"><p>{0}</p><p>{1}</p></section>', [0, 1]), ('<section id="search"><p>{0}</p></section>', [0]),
    ('<div class="related-reading"><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></div>', []),
    ('<div class="seitenleiste"><p>{0}</p></div>', []), ('<div id="kommentare"><p>{0}</p></div>', []),
    ('<section id="comments"><p>{0}</p></section>', []), ('<div class="publicité"><p>{0}</p></div>', []),
    ('<p>One <span class="ad">buy <span>this</span> now </span>two.</p>', ["One two."]),
    ('<p>One <span class="search-term">two</span>.</p>', ["One two."]), ('<p>One <span class="ad">two.</p><p>Three.</p>', ["One", "Three."])])
def test_names_drop_no_section_that_reads_like_the_article(part, kept):
    texts = [f"{prose(i, 30)}, and so on." for i in range(4)]
    page = f"<article><p>{texts[2]}</p>{part.format(*texts)}<p>{texts[3]}</p></article>"
    assert html_text.main_blocks(page) == [texts[2], *(k if isinstance(k, str) else texts[k] for k in kept), texts[3]]


@pytest.mark.parametrize("tag", ["<div>", "<div class='comment-{}'>", "<li>", "</b></p><div>", "<ul><li></td>"])
def test_deeply_nested_pages(tag):
    page = "".join(tag.format(i) for i in range(50_000)) + "<p>One, two, three.</p>"
    assert html_text.main_blocks(page) == ["One, two, three."]


def test_broken_quotes_end_with_their_tag():
    # Deliberately broken markup, made up for this test.
    assert html_text.main_blocks("<article><p class='a''>One, and</p><p title=\"b>two, and</p><p>three.</p>") == ["One, and", "two, and", "three."]
    assert html_text.main_blocks("<p>One, two.</p>" + "<a x=\">\"" * 100_000) == ["One, two."]


def test_pipeline_stages_keep_columns(spark):
    import corpus_pipeline
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, base).toPandas()
    assert len(out) and out.intact.all() and (out.n_tokens == out.token_ids.str.len() // 4).all()


def test_pipeline_stages_on_odd_rows(spark, odd):
    """Columns named like those that stages add come through as they were."""
    import corpus_pipeline
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    added = ["predicted", "component_id", "removed_spans", "removed_bytes", "source_size", "target", "taken", "columns", "nth pass"]
    docs = odd.withColumns({"n_chars": F.length("text").cast("long")} | {c: F.lit(c) for c in added})
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, base)
            found = out.toPandas()
            assert len(found) or rows is not docs, name
            if stage is not corpus_pipeline.encode:
                assert out.columns == docs.columns
                assert all((found[c] == c).all() for c in added), name
                assert (found.text.str.len().fillna(-1) == found.n_chars.fillna(-1)).all(), name
