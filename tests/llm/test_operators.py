"""Text operators against brute force, exact round trips and held-out rows; all texts are made up."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from cinestat.llm.decontaminate import benchmark_hits
from cinestat.llm.language_model import fit_pairs, score_texts
from cinestat.llm.line_rules import quality_rules, without_furniture
from cinestat.llm.main_text import extract_main_text, main_text
from cinestat.llm.near_duplicates import near_duplicates
from cinestat.llm.pieces import decode_ids, encode_documents, load_pieces
from cinestat.llm.quality_model import score_quality
from cinestat.llm.quotations import rebuild_conversations
from cinestat.llm.toxicity import grade_toxicity, without_toxic
from cinestat.llm.url_rules import judge_urls, rule_table

ODD = [(None, None), (None, "a b"), (1, ""), (1, ""), (2, " \n\t "), (3, "é ▁ 日本 😀\x00 x" * 50), (4, "w" * 200_000)]


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with an extra column that no operator may trip over."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string").repartition(3)


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{int(draw.paretovariate(0.8)) % 5000}" for _ in range(n)]


def plain(seed: int, n: int) -> list[str]:
    """Words that hardly repeat."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(100_000)}" for _ in range(n)]


def test_near_duplicates_match_brute_force(spark: SparkSession) -> None:
    draw, rows = random.Random(1), []
    for group in range(12):
        base = prose(group, 120)
        for copy in range(12):
            words = list(base)
            for _ in range(copy % 5):
                words[draw.randrange(120)] = f"new{draw.random()}"
            rows.append((len(rows), " ".join(words)))
    rows += [(500, "one two"), (501, "One  two"), (502, ""), (503, None)]
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[d]] == root[d] for d in root):
            break
    got = near_duplicates(corpus(spark, rows), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), root[d]) for d in sets}


def test_one_text_leads_each_group_even_if_ids_repeat(spark: SparkSession) -> None:
    base = plain(1, 200)
    rows = [(5, " ".join(base)), (5, " ".join(base[:-1])), (5, " ".join(base)), (None, " ".join(base[1:])), (5, " ".join(plain(2, 90)))]
    got = near_duplicates(corpus(spark, rows)).collect()
    assert {r["component_id"] for r in got} == {5}
    assert len({r["row_key"] for r in got if r["leads"]}) == 2
    assert sorted(r["n_shingles"] for r in got if r["leads"])[0] == 86


def test_long_passages_of_an_item_are_hit_whole(spark: SparkSession) -> None:
    item, short = plain(5, 700), plain(6, 4)
    rows = [(1, " ".join(["a"] + item + ["b"] + short)), (2, " ".join(item[300:] + ["c"] + item[:309])), (3, " ".join(item * 3))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in benchmark_hits(corpus(spark, rows), items).collect()}
    assert got == {1: (704, ["1", "2"]), 2: (709, ["1"]), 3: (2100, ["1"])}


def test_benchmark_hits_match_brute_force(spark: SparkSession) -> None:
    items = [(i, " ".join(prose(100 + i, 25))) for i in range(6)] + [(7, "tiny item"), (8, "..."), (9, None), (10, "solo")]
    rows = []
    for i in range(40):
        text = prose(i, 60)
        source = items[i % 6][1].split()
        text[20:20] = source[i % 9 : i % 9 + i % 15]
        rows.append((i, ", ".join(text) + (" TINY item" if i % 7 == 0 else "")))
    windows = {}
    for item, text in items:
        words = re.findall(r"[a-z0-9]+", text or "")
        n = min(10, len(words))
        for a in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[a : a + n]), set()).add(str(item))
    expected = {}
    for doc, text in rows:
        words, hit, found = re.findall(r"[a-z0-9]+", text.lower()), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(words[a : a + n])]
        expected[doc] = (len(words), len(hit), sorted(found))
    got = benchmark_hits(corpus(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == expected


def test_line_rules_remove_furniture_but_not_copies(spark: SparkSession) -> None:
    menu = "\n".join(" ".join(plain(900 + i, 20)) for i in range(6))
    depleted = [(i, menu + "\n" + " ".join(plain(i, 30))) for i in range(40)]
    normal = [(100 + i, menu + "\n" + " ".join(plain(100 + i, 600))) for i in range(60)]
    copies = [(200 + i, " ".join(plain(999, 300))) for i in range(40)]
    judged = quality_rules(corpus(spark, depleted + normal + copies).withColumnRenamed("row", "source")).collect()
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == {d for d, _ in normal + copies}


def test_thin_pages_of_one_template_are_rejected_but_near_copies_are_not(spark: SparkSession) -> None:
    thin = []
    for template in range(12):
        menu = [" ".join(plain(7000 + 10 * template + i, 20)) for i in range(6)]
        thin += [(1000 * template + i, "\n".join([*menu, " ".join(plain(1000 * template + i, 30))]), f"h{template}") for i in range(40)]
    article, copies = [plain(8000 + i, 80) for i in range(5)], []
    for i in range(60):
        edited = [list(line) for line in article]
        edited[i % 5][i] = f"new{i}"
        copies.append((90_000 + i, "\n".join(map(" ".join, edited)), "copies"))
    docs = spark.createDataFrame(thin + copies, "doc_id long, text string, source string")
    assert {r["doc_id"] for r in quality_rules(docs).where("kept").collect()} == {d for d, _, _ in copies}


@pytest.mark.parametrize("copies", [1, 2, 3, 4])
@pytest.mark.parametrize("sent", [0, 1 << 18])
def test_menus_go_however_many_near_copies_an_article_has(spark: SparkSession, copies: int, sent: int) -> None:
    menu, rows = "\n".join(" ".join(plain(50 + i, 20)) for i in range(6)), []
    for article in range(60):
        lines = [plain(1000 * article + i, 40) for i in range(5)]
        for copy in range(copies):
            edited = [list(line) for line in lines]
            edited[copy][7 * copy] = f"new{article}"
            rows.append((len(rows), "\n".join([menu, *map(" ".join, edited)]), "h"))
    # Another host holds nothing but near copies of one article.
    for copy in range(900):
        edited = [plain(90_000 + i, 80) for i in range(5)]
        edited[copy % 5][copy % 80] = f"new{copy}"
        rows.append((10_000 + copy, "\n".join(map(" ".join, edited)), "copies"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in quality_rules(docs, sent=sent).collect()}
    for doc, text, host in rows:
        assert got[doc]["kept"] and got[doc]["text"] == (text.removeprefix(menu + "\n") if host == "h" else text)


def test_base_measures_match_plain_python(spark: SparkSession, data_root: str) -> None:
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", "source")
    expected = []
    for doc, text, _ in docs.collect():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        twice = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        n = len(words)
        expected.append(
            (doc, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice), n < 50 or 100 * len(twice) > 50 * n)
        )
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(tuple, quality_rules(docs).select(*names).collect()), key=str) == sorted(expected, key=str)


def test_furniture_lines_leave_the_text(spark: SparkSession) -> None:
    own = {i: [" ".join(plain(i, 60)), "", f"  Last  line {i}"] for i in range(30)}
    rows = [(i, "\n".join([a, "Home |  About us", b, "HOME | about us", c]), "h", i) for i, (a, b, c) in own.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, n_chars long")
    expected = sorted((i, "\n".join(own[i])) for i in [*own, 0])
    judged = quality_rules(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in judged) == expected
    assert {r["n_words"] - r["n_left_words"] for r in judged} == {8}
    assert without_furniture(docs).columns == docs.columns
    left = corpus_pipeline.apply_quality_rules(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == expected
    assert all(r["n_chars"] == len(r["text"]) for r in left)


def test_url_rules_prefer_the_longest(spark: SparkSession) -> None:
    urls = ["http://A.example.COM/en/x", "http://www.example.com/en/", "http://x.net/fr", "http://x.net/fr/?q", "net/fr/", None]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rule_table(spark)).collect()
    rules = {r["page_id"]: (r["rule"], r["verdict"]) for r in got}
    assert rules == {
        0: ("example.com/en/", "block"), 1: ("www.example.com/en/", "allow"), 2: (None, "allow"),
        3: ("net/fr/", "block"), 4: (None, "allow"), 5: (None, "allow"),
    }


def test_main_text_leaves_page_furniture_out() -> None:
    page = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='side sidebar'>Buy this, now. Really, do.</div><main><article>"
        "<h1>Head</h1><p>First &amp; long\n sentence, with <b>marks</b>.<p>Second; one.</article>"
        "<div id=comments><p>I liked it, a lot. Thanks!</div></main><script>'</p>'</script><footer>&copy; x, y.</footer>"
    )
    assert main_text(page) == "Head\nFirst & long sentence, with marks.\nSecond; one."
    layout = (
        "<body class='has-ads sidebar'><div id=header><p>Site name.</div><div class='page with-sidebar'><article>"
        "<div class=header><h1>Head</h1></div><p>One, two.</article></div></body>"
    )
    assert main_text(layout) == "Head\nOne, two."
    assert main_text(None) == main_text("") == main_text("<br><p>") == ""


def test_main_text_keeps_whole_articles() -> None:
    story = "<p>A first sentence, with more. And another; it goes on, and on.</p>" * 3
    lines = "\n".join(["A first sentence, with more. And another; it goes on, and on."] * 3)
    beside = f"<body><nav>Home</nav><div><h1>Head</h1><p>Short.</p><div class=text>{story}</div></div><footer>x</footer></body>"
    assert main_text(beside) == f"Head\nShort.\n{lines}"
    assert main_text(f'<article class="post category-social"><h1>Head</h1><div>{story}</div></article>') == f"Head\n{lines}"
    assert main_text(f'<div class="banner">Buy, now.</div><div class="promo page">{story}</div>') == lines
    comments = f'<ol class="comment-list"><li>{"<p>I, too, think so. Really.</p>" * 50}</li></ol>'
    assert main_text(f"<main>{story}{comments}</main>") == lines


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x", "<! ", "<a '", '<p "><a ', "</script", "<!--", "<title", "&amp", "<article><p>x "])
def test_broken_pages_take_time_in_proportion(part: str) -> None:
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text(part * n)
        return time.process_time() - start

    assert seconds(40_000) < 4 * seconds(20_000) + 0.5 and seconds(40_000) < 10


def test_pieces_restore_every_text(spark: SparkSession) -> None:
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = encode_documents(corpus(spark, [*ODD, (9, "  two  spaces "), (10, "▁▁a▁")]), pieces, check=True).collect()
    assert all(r["restored"] for r in coded)
    assert decode_ids(pieces, next(r["ids"] for r in coded if r["doc_id"] == 10)) == "▁▁a▁"


def test_class_probabilities_add_up_and_beat_frequencies() -> None:
    pairs = np.array([[90.0, 5, 5], [5, 90, 5], [5, 5, 900]])
    chances = fit_pairs(pairs, width=4, steps=400)
    assert np.allclose((10**chances).sum(1), 1)
    assert (pairs * chances).sum() > (pairs * np.log10(pairs.sum(0) / pairs.sum())).sum()


def test_base_scores_match_plain_counts(spark: SparkSession) -> None:
    rows = [(i, " ".join(prose(i, 50))) for i in range(40)] + [(90, " ".join(f"x{i}" for i in range(140_000))), (91, None), (92, "never seen")]
    docs = corpus(spark, rows)
    counts = Counter(w for i, text in rows if i < 92 for w in [*(text or "").lower().split(), None])
    total, kinds = counts.total(), len(counts)
    for r in score_texts(docs, docs.where("doc_id < 92")).collect():
        words = [*(dict(rows)[r["doc_id"]] or "").lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert np.isclose(r["base_score"], base) and r["score"] < 0


def test_models_separate_held_out_texts(spark: SparkSession) -> None:
    rows = [(i, " ".join(prose(i, 80) + (["vilest", f"vile{i}"] if i % 3 == 0 else []))) for i in range(300)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 4 == 0 else t) for i, t in rows]
    docs = corpus(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(200)], "doc_id long, label int, toxic int")
    quality = {r["doc_id"]: r["score"] >= 0.5 for r in score_quality(docs, labels).collect()}
    assert all(quality[i] == (i % 4 != 0) for i in range(300))
    toxic = {r["doc_id"]: r["toxic"] for r in grade_toxicity(docs, labels).collect()}
    assert all(toxic[i] == (i % 3 == 0) for i in range(300))
    assert {r["doc_id"] for r in without_toxic(docs, labels).collect()} == {i for i in range(300) if i % 3}


def test_without_labels_nothing_is_judged(spark: SparkSession) -> None:
    docs = corpus(spark, ODD)
    for rows in ([], [(1, 1, 1), (None, 0, 0)], [(1, 1, 1), (3, 0, 0), (4, None, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, label int, toxic int")
        assert [r["score"] for r in score_quality(docs, labels).collect()] == [0.5] * len(ODD)
        assert {(r["severity"], r["toxic"]) for r in grade_toxicity(docs, labels).collect()} == {(0.0, False)}
        assert without_toxic(docs, labels).count() == len(ODD)


def test_toxicity_is_learnt_from_documents_that_were_dropped_before(spark: SparkSession, tmp_path: Path) -> None:
    docs = corpus(spark, [(i, " ".join(prose(i, 80) + ["vilest", f"vile{i}"] * (i % 3 == 0))) for i in range(300)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs.where("doc_id >= 200"), str(tmp_path))
    assert {r["doc_id"] for r in left.collect()} == {i for i in range(200, 300) if i % 3}


def test_conversations_are_rebuilt_from_quotes(spark: SparkSession) -> None:
    messages = [
        (1, 0, "a", "Shall we meet?\nOn Monday."),
        (1, 1, "b", "On Friday, a wrote:\n> Shall we  meet?\n> On Monday.\nYes."),
        (1, 2, "a", ">> shall we meet?\n>> On Monday.\n> Yes.\nGood."),
        (1, 3, "c", "> On Monday.\nNot me."),
        (1, 4, "c", "> never said\nWhat?"),
        (None, None, None, None),
    ]
    got = rebuild_conversations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()
    rows = [(r["turn"], r["root"], r["depth"], r["reply_to"], r["text"]) for r in got if r["conv_id"]]
    assert rows == [
        (0, 0, 0, None, "Shall we meet?\nOn Monday."), (1, 0, 1, 0, "Yes."), (3, 0, 1, 0, "Not me."), (2, 0, 2, 1, "Good."),
        (4, 4, 0, None, "What?"),
    ]
    assert len(got) == len(messages)


def test_replies_go_to_the_message_that_shares_most_of_the_quote(spark: SparkSession) -> None:
    # Made-up messages; a draw decides which earlier one each quotes, and greetings repeat.
    draw, rows, expected = random.Random(4), [], {}
    for turn in range(2500):
        own = ["Hi all,", f"I am number {turn}.", draw.choice(["Thanks!", "Yes.", "No."])]
        quote = []
        if turn:
            expected[turn] = draw.randrange(turn)
            quote = ["> " + line for line in rows[expected[turn]][1][-3 : draw.choice([-1, None])]]
        rows.append((turn, [*quote, *own]))
    messages = spark.createDataFrame([(7, t, "a", "\n".join(lines)) for t, lines in rows], "conv_id long, turn long, role string, text string")
    got = {r["turn"]: r["reply_to"] for r in rebuild_conversations(messages).collect()}
    assert got == {0: None} | expected


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_missing_rows_are_kept(spark: SparkSession, rows: list[tuple]) -> None:
    docs, n = corpus(spark, rows), len(rows)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(docs).count() == n
    assert benchmark_hits(docs, items).count() == n
    assert quality_rules(docs.withColumnRenamed("row", "source")).count() == n
    assert score_texts(docs, docs).count() == n
    messages = docs.selectExpr("doc_id conv_id", "doc_id turn", "text role", "text", "row", "row parent")
    assert rebuild_conversations(messages).count() == n
    pages = docs.selectExpr("doc_id page_id", "text url", "text html", "row")
    assert extract_main_text(pages).count() == n
    assert judge_urls(pages, rule_table(spark)).count() == n


@pytest.mark.parametrize("rows", [ODD, []])
def test_learned_scores_cover_odd_and_missing_rows(spark: SparkSession, rows: list[tuple]) -> None:
    known = [(1000 + i, " ".join(plain(i, 60) + ["vilest"] * (i % 2))) for i in range(40)] if rows else []
    docs = corpus(spark, rows + known)
    labels = spark.createDataFrame(
        [(1000 + i, i % 2, i % 2) for i in range(40)] + [(None, 1, 1), (1, None, None), (1001, 1, 1)],
        "doc_id long, label int, toxic int",
    )
    scores = score_quality(docs, labels).collect()
    assert len(scores) == len(rows + known) and all(0 <= r["score"] <= 1 for r in scores)
    grades = grade_toxicity(docs, labels).collect()
    assert len(grades) == len(rows + known) and all(0 <= r["severity"] <= 3 for r in grades)
    assert without_toxic(docs, labels).columns == docs.columns
