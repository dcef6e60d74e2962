"""Corpus operators on small made-up tables with odd rows, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickrank.llm import byte_prediction, near_duplicates, queries
from clickrank.llm.benchmark_overlap import benchmark_overlap
from clickrank.llm.byte_bpe import decode_ids, encode_texts
from clickrank.llm.components import connected_components
from clickrank.llm.exact_duplicates import mark_copies
from clickrank.llm.languages import best_path, identify_languages, learn_languages
from clickrank.llm.line_templates import drop_recurring_lines
from clickrank.llm.near_duplicates import near_duplicate_groups
from clickrank.llm.sharding import assign_shards
from clickrank.llm.url_filter import judge_urls, learn_url_filter, url_filter_errors
from clickrank.llm.warc_derivatives import derive, derive_records, write_warc

WORDS = "river stone über lamp garden seven cloud paper window naïve horse letter engine candle market".split()
LONG = " ".join(WORDS[i * i % 13] + str(i % 7) for i in range(3000))
STORY = " ".join(WORDS[i * 7 % 15] + WORDS[i % 11] for i in range(80))
# Made up for these tests: copies, near copies, nulls, texts without words, one long text.
TEXTS = [
    STORY, STORY.replace(" ", "\t\n", 3), STORY.encode().upper().decode(), STORY + " the end", None, "", " \n ", "two words", "Two  Words", "1234 !!",
    LONG, LONG + " more", "a\x00b\ufeff 漢字 тест", "the river and the stone", STORY, "x" * 5000,
]
COLUMNS = "doc_id bigint, text string, id string, words int, shard int, template string"


@pytest.fixture(scope="module")
def docs(spark):
    """Other columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", None, 1, "y") for i, text in enumerate(TEXTS)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df):
    return {row["id"]: row for row in df.collect()}


def plain_jump(key, shards):
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards(spark, docs, none):
    keys = spark.createDataFrame([(k, "t") for k in (-5, 0, 7, 7, 2**62, None)], "doc_id bigint, text string")
    rows = assign_shards(docs.select("doc_id", "text").unionByName(keys), 6).collect()
    for row in rows:
        assert (row.shard, row.grown_shard) == (plain_jump((row.id or 0) % 2**64, 6), plain_jump((row.id or 0) % 2**64, 7))
        assert row.grown_shard in (row.shard, 6)
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(none, 6).count() == 0


def test_byte_model_equals_a_plain_trie(spark, docs, none):
    learn = F.col("doc_id") % 3 != 0
    scores = by_id(byte_prediction.score_texts(docs, learn))
    order, start, end = byte_prediction.ORDER, byte_prediction.START, byte_prediction.END
    padded = [bytes([start] * order) + (text or "").encode() + bytes([end]) for text in TEXTS]
    trie: dict[bytes, Counter] = {}
    words = Counter()
    for i, data in enumerate(padded):
        if i % 3:
            words.update([*(TEXTS[i] or "").encode().lower().split(), None])
            for at in range(order, len(data)):
                for length in range(order + 1):
                    trie.setdefault(data[at - length : at], Counter())[data[at]] += 1

    def log_probability(data, at):
        excluded, escaped = set(), 0.0
        for length in range(order, -1, -1):
            seen = {k: n for k, n in trie.get(data[at - length : at], {}).items() if k not in excluded}
            if data[at] in seen:
                return escaped + math.log10((seen[data[at]] - 0.5) / sum(seen.values()))
            if seen:
                escaped += math.log10(len(seen) / 2 / sum(seen.values()))
                excluded |= set(seen)
        return escaped - math.log10(256 - len(excluded))

    total = sum(words.values())
    for i, data in enumerate(padded):
        assert scores[i].score == pytest.approx(sum(log_probability(data, at) for at in range(order, len(data))))
        tokens = [*(TEXTS[i] or "").encode().lower().split(), None]
        base = sum(math.log10((words[t] + 0.1) / (total + 0.1 * (len(words) + 1))) for t in tokens)
        assert scores[i].base_score == pytest.approx(base)
        assert (scores[i].n_tokens, scores[i].n_known, scores[i].train_tokens) == (len(tokens), sum(words[t] > 0 for t in tokens), total)
    assert byte_prediction.score_texts(none, learn).count() == 0


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("small_bucket", [12, 1])
def test_near_duplicates_equal_brute_force(spark, none, monkeypatch, small_bucket):
    # With buckets of two taken as large, most links must come from the join across components.
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_duplicates, "CENTRAL_MEMBERS", 4 if small_bucket > 1 else 1)
    edits = [" ".join("new" if (j + i) % 97 < i // 9 else w for j, w in enumerate(LONG.split()[:400])) for i in range(30)]
    rows = [*enumerate(TEXTS), *enumerate(edits, 100)]
    found = by_id(near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")))
    sets, root = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = {k: new if r == old else r for k, r in root.items()}
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicate_groups(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(7, i) for i in range(100, 200)] + [(7, 3), (5, 5)]
    found = {tuple(row) for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {(i, 20) for i in range(20, 41)} | {(i, 3) for i in (3, 7, *range(100, 200))}


def test_exact_copies(docs, none):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(i)
    found = by_id(mark_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i])[2:] == (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
    assert mark_copies(none).count() == 0


def test_benchmark_passages(spark, docs, none):
    window = " ".join(STORY.split()[20:32])
    items = spark.createDataFrame([(3, f"Unseen, {window}!"), (1, "two words"), (2, None), (4, "!?"), (5, "absent")], "item_id int, text string")
    found = by_id(benchmark_overlap(docs, items))
    assert found[0].hit_places == list(range(20, 32)) and found[0].item_ids == ["3"]
    assert {i for i, row in found.items() if row.hit_places} == {0, 1, 2, 3, 7, 8, 14}
    assert found[7].item_ids == ["1"] and found[4].n_words == 0 and found[12].n_words == 4
    assert benchmark_overlap(none, items).count() == 0
    assert not any(row.hit_places for row in benchmark_overlap(docs, items.limit(0)).collect())


def test_languages_of_mixed_text(spark, none):
    english, russian = "the river and the old stone bridge", "старый каменный мост над рекой"
    german = "über den alten Fluss führt die steinerne Brücke"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), ("x", None)], "text string, lang string")
    model = learn_languages(labelled)
    texts = [english, german, russian, f"{english} {english} {russian}", None, "12 !?", ""]
    found = by_id(identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model))
    assert [found[i].lang_pred for i in range(7)] == ["en", "de", "ru", "en", "und", "und", "und"]
    assert [tuple(span) for span in found[3].spans] == [(0, "en"), (14, "ru")] and 0.5 < found[3].score < 1
    assert identify_languages(none, model).count() == 0
    assert identify_languages(labelled.withColumn("doc_id", F.lit(1)), learn_languages(labelled.limit(0))).first().lang_pred == "und"


@pytest.mark.parametrize("piece_words", [1, 3, 1000])
def test_best_path_scores_highest(piece_words):
    rng = np.random.default_rng(5)
    counts = [6, 0, 1, 7, 4]
    bounds = np.concatenate(([0], np.cumsum(counts)))
    scores = (rng.normal(size=(bounds[-1], 3)) * 4).astype(np.float32)
    labels = best_path(scores, bounds, 5.0, piece_words=piece_words).tolist()
    for first, end in zip(bounds, bounds[1:]):
        def total(path):
            return sum(scores[first + i, k] for i, k in enumerate(path)) - 5.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert tuple(labels[first:end]) == max(itertools.product(range(3), repeat=end - first), key=total)


def test_language_of_a_very_long_text(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    text = "the dog and the cat " * 60_000 + "die Katze und der Hund " * 50_000
    row = identify_languages(spark.createDataFrame([(1, text)], "doc_id int, text string"), learn_languages(labelled)).first()
    assert row.lang_pred == "de" and [tuple(span) for span in row.spans] == [(0, "en"), (300_000, "de")]


def test_every_script_has_a_language(spark):
    texts = ["ދިވެހި ބަސް", "ܠܫܢܐ ܣܘܪܝܝܐ", "ߒߞߏ", "𞤀𞤣𞤤𞤢𞤥", "Ｆｕｌｌ ｗｉｄｔｈ", "ﺍﻟﻌﺮﺑﻴﺔ", "ʻ", "ª"]
    labelled = spark.createDataFrame([(i, text, f"l{i}") for i, text in enumerate(texts)], "doc_id int, text string, lang string")
    found = by_id(identify_languages(labelled, learn_languages(labelled)))
    assert all(found[i].lang_pred != "und" and found[i].score > 0 for i in range(len(texts)))
    assert all(found[i].lang_pred == f"l{i}" for i in range(6))


def test_signs_do_not_change_the_script_of_a_word(spark):
    english, french = "hello world and all the people " * 50 + "“hello”", "bonjour le monde et les gens " * 50 + "“bonjour” " * 8
    rows = [(1, english, "en"), (2, french, "fr"), (3, "“hello” “people”", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert by_id(identify_languages(docs, learn_languages(docs)))[3].lang_pred == "en"


def test_tokens_equal_those_of_whole_texts_however_they_are_cut(docs, none):
    vocabulary = queries.multilingual_vocabulary()
    whole = by_id(decode_ids(encode_texts(docs, vocabulary), vocabulary))
    cut = by_id(encode_texts(docs, vocabulary, chunk_chars=700, overlap_chars=60))
    for i, text in enumerate(TEXTS):
        assert bytes(whole[i].decoded) == (text or "").encode()
        assert cut[i].token_ids == whole[i].token_ids
    repeated = encode_texts(docs.where("doc_id = 10").unionByName(docs.where("doc_id = 10")), vocabulary, chunk_chars=700, overlap_chars=60)
    assert [row.token_ids for row in repeated.collect()] == [whole[10].token_ids] * 2
    assert encode_texts(none, vocabulary).count() == 0


def test_tokens_equal_the_tokenizer_s_even_for_endless_white_space(spark, docs):
    vocabulary = queries.multilingual_vocabulary()
    plain = tiktoken.Encoding("plain", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks(), special_tokens={})
    found = by_id(encode_texts(docs, vocabulary))
    assert all(found[i].token_ids == plain.encode_ordinary(text or "") for i, text in enumerate(TEXTS))
    parts = ["one", " " * 1_199_999, " two", "\n" * 1_199_999, "\n", "3"]
    row = encode_texts(spark.createDataFrame([(1, "".join(parts))], "doc_id int, text string"), vocabulary).first()
    ranks = {vocabulary.ranks()[b" "], vocabulary.ranks()[b"\n"]}
    assert bytes(decode_ids(spark.createDataFrame([row]), vocabulary).first().decoded).decode() == "".join(parts)
    assert [i for i in row.token_ids if i not in ranks][-1:] == plain.encode_ordinary("3")


def test_recurring_lines(spark, none):
    rows = [(i, f"Own text number{i} of this page\nCopyright 20{i:02d} by Some Company, all rights reserved\nok", "x") for i in range(12)]
    rows += [(50, None, "x"), (51, "", "x"), (None, rows[0][1], "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, line string")
    cleaned, n_lines, n_dropped = drop_recurring_lines(frame)
    found = {row.doc_id: row for row in cleaned.collect()}
    assert found[0].text == rows[0][1] and found[50].text is None and found[51].text == ""
    assert all(found[i].text == "ok" and found[i][n_dropped] == 2 and found[i][n_lines] == 3 for i in range(1, 12))
    assert drop_recurring_lines(none)[0].count() == 0


def test_recurring_sentences_leave_the_rest_of_their_line(spark):
    shared = "Read our terms of use before you order."
    rows = [(i, f"  {WORDS[i]} {WORDS[i + 1]} came first. {shared} {WORDS[i + 2]}!\n\n{shared}") for i in range(12)]
    cleaned, _, n_dropped = drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {row.doc_id: row for row in cleaned.collect()}
    assert found[0].text == rows[0][1]
    assert all(found[i].text == f"  {WORDS[i]} {WORDS[i + 1]} came first. {WORDS[i + 2]}!\n" and found[i][n_dropped] == 1 for i in range(1, 12))


def test_rows_of_figures_recur_only_when_equal(spark):
    rows = [(i, f"{i} {i * 7} {i + 50}\n| {i} | {i + 3} |\n" + " ".join(str(i + j) for j in range(12)) + "\n1 2 3") for i in range(12)]
    cleaned = drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))[0]
    assert {row.doc_id: row.text for row in cleaned.collect()} == {i: text if i == 0 else text.removesuffix("\n1 2 3") for i, text in rows}


def test_long_passages_are_dropped_from_the_second_document_on(spark):
    passage = " ".join(f"{WORDS[i % 15]}{WORDS[i * i % 11]}{chr(97 + i % 23)}" for i in range(60))
    short = " ".join(passage.split()[:49])
    rows = [(1, f"one {passage} two"), (2, f"three four {passage} five\nsix"), (3, f"{passage}\nseven"), (4, f"eight {short} nine"), (None, passage)]
    cleaned, _, n_dropped = drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {row.doc_id: (row.text, row[n_dropped]) for row in cleaned.collect()}
    assert found == {1: (rows[0][1], 0), 2: ("three four five\nsix", 0), 3: ("seven", 1), 4: (rows[3][1], 0), None: ("", 1)}


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    pieces = [[f"{rng.choice(WORDS)}{rng.randrange(10**6)}" for _ in range(rng.choice((20, 45, 70, 130)))] for _ in range(8)]
    tokens = [(i // 2 if i < 4 else i, sum(rng.choices(pieces, k=rng.randrange(1, 6)), [])) for i in range(40)]
    tokens += [(40, ["again"] * 300), (41, ["again"] * 70 + ["end"]), (None, tokens[7][1]), (7, tokens[7][1])]
    order = {doc_id: math.inf if doc_id is None else doc_id for doc_id, _ in tokens}
    first = {}
    for doc_id, words in tokens:
        for i in range(len(words) - 49):
            passage = tuple(words[i : i + 50])
            first[passage] = min(first.get(passage, math.inf), order[doc_id])
    expected = []
    for doc_id, words in tokens:
        gone = {i + j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] != order[doc_id] for j in range(50)}
        expected.append((doc_id, [word for i, word in enumerate(words) if i not in gone]))
    frame = spark.createDataFrame([(doc_id, " ".join(words), 1) for doc_id, words in tokens], "doc_id bigint, text string, _left int")
    # So many documents that no template recurs: only passages count here.
    cleaned = drop_recurring_lines(frame, least_documents=100)[0]
    assert cleaned.columns[:3] == frame.columns
    assert Counter((row.doc_id, *row.text.split()) for row in cleaned.collect()) == Counter((doc_id, *words) for doc_id, words in expected)


def labelled_hosts(spark, blocked, allowed):
    """Addresses made up for these tests, with label 1 for those to block."""
    rows = [(form.format(name), label) for label, names in ((1.0, blocked), (0.0, allowed)) for name in names.split()
            for form in ("http://{}.example.com/en/1", "https://www.{}.example.net/de/", "http://m.{}.example.org/fr/2")]
    return spark.createDataFrame([*rows, ("http://unlabelled.example.com/", None)], "url string, label double")


BLOCKED_HOSTS = "casino casino-bonus vegas-casino bets free-bets sports-bets pills buy-pills pills-online"
ALLOWED_HOSTS = "gardening garden-notes weather weather-station museum history-museum library citylibrary school"


def test_url_filter_on_unknown_hosts(spark):
    model = learn_url_filter(labelled_hosts(spark, BLOCKED_HOSTS, ALLOWED_HOSTS))
    unknown = labelled_hosts(spark, "royal-casino pills-and-bets", "museum-school my-weather")
    assert tuple(url_filter_errors(unknown, model).first()) == (12, 0, 0)
    swapped = unknown.withColumn("label", 1 - F.col("label"))
    assert tuple(url_filter_errors(swapped, model).first()) == (12, 6, 6)
    assert tuple(url_filter_errors(unknown.limit(0), model).first()) == (0, 0, 0)


def test_url_verdicts_with_repeated_rows_and_clashing_columns(spark):
    model = learn_url_filter(labelled_hosts(spark, BLOCKED_HOSTS, ALLOWED_HOSTS))
    pages = spark.createDataFrame([(1, "http://casino.example.com/a")] * 2 + [(None, None)], "page_id int, url string")
    for name in ("id", "host", "features", "probability", "letters"):
        pages = pages.withColumn(name, F.lit("kept apart"))
    found = judge_urls(pages, model, queries.URL_RULES)
    assert sorted((row.id or 0, row.host, row.verdict) for row in found.collect())[1:] == [(1, "casino.example.com", "block")] * 2
    assert judge_urls(pages.limit(0), model, ()).count() == 0


def test_url_verdicts(spark):
    # The last two hosts are not among those learned.
    urls = ["HTTP://A.Example.NET/en/1?x", "http://a.example.net", "x://example.com/de/", None, "no address", "http://casino-bets-online.example.com/en", "http://gardening-weather.example.com/en"]
    model = learn_url_filter(labelled_hosts(spark, BLOCKED_HOSTS, ALLOWED_HOSTS))
    found = by_id(judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), model, queries.URL_RULES))
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (found[1].path, found[1].rule) == ("", None)
    assert (found[2].rule, found[2].verdict) == ("example.com/de/", "block")
    assert [(found[i].host, found[i].path) for i in (3, 4)] == [("", "")] * 2
    assert [found[i].verdict for i in (5, 6)] == ["block", "allow"]


def test_records_refer_to_their_response(spark, tmp_path):
    page = "<title>A &amp; B</title><script>no()</script><p>One<br>two <a href='/x'>link</a></p>"
    answer = f"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n{page}"
    frame = spark.createDataFrame([(1, "http://h.test/a", answer), (2, None, None)], "page_id int, url string, html string")
    records = derive_records(frame)
    about, text = records.where("id = 1").orderBy(F.desc("warc_type")).collect()[::1]
    assert about.warc_type == "metadata" and '"Server": "test"' in about.content and '"http://h.test/x"' in about.content
    assert text.content == "A & B\nOne\ntwo link" and about.refers_to == text.refers_to and about.source_digest == text.source_digest
    assert f"Content-Length: {len(text.content.encode())}\r\n" in text.record
    assert records.where("id = 2").count() == 2
    write_warc(records, str(tmp_path / "warc"))
    members = []
    for file in (tmp_path / "warc").glob("part-*"):
        left = file.read_bytes()
        while left:
            member = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append(member.decompress(left).decode())
            left = member.unused_data
    assert sorted(members) == sorted(f"{row.record}\r\n\r\n" for row in records.collect())


def test_records_keep_digests_and_headers(spark):
    page = "<title>\r\nline ends\r\n</title>\r\n\r\nkept"
    answer = f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nset: x\r\n y\r\nSet-Cookie: b=2\r\n\r\n{page}"
    frame = spark.createDataFrame([(1, answer, None), (1, answer, "sha1:OWN")], "page_id int, html string, digest string").withColumn("url", F.lit("http://h.test"))
    records = derive_records(frame, digest_column="digest").collect()
    own = "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    assert Counter(row.source_digest for row in records) == {own: 2, "sha1:OWN": 2}
    assert all(f"WARC-Refers-To-Payload-Digest: {row.source_digest}\r\n" in row.record for row in records)
    about = json.loads(next(row.content for row in records if row.warc_type == "metadata"))
    assert about["headers"] == {"Set-Cookie": ["a=1", "b=2"], "set": "x y"} and about["title"] == "line ends"
    assert derive_records(frame.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<title>", "<a <", "<a href ", "<!--", "<p", "</script", "<a title='"])
def test_long_pages_take_time_in_proportion(part):
    began = time.perf_counter()
    derive("http://h.test", part * 100_000, None, "")
    derive("http://h.test", part * 100_000 + ">", None, "")
    assert time.perf_counter() - began < 5


def test_whole_pipeline(spark, sf0001):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == ["doc_id", "token_ids"] and 0 < result.count() <= 200
    assert result.select("doc_id").distinct().count() == result.count()


def test_documents_stay_when_no_language_is_known(spark):
    import corpus_pipeline

    rows = [(1, "A clean text", None), (2, "漢字", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_held_out_documents_are_told_by_their_id(spark):
    ids = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", queries.id_remainder(5).alias("left")).collect()
    assert all(row.left == zlib.crc32(str(row.doc_id).encode()) % 5 for row in ids)
