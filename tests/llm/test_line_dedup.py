import random
import time

import numpy as np

from wearcast.llm.line_dedup import Outline, common_words, longest_rising, remove_repeated_lines, rising_chains

SCHEMA = "doc_id bigint, text string, n_chars bigint, first_id string"


def passage(name, words=30):
    return " ".join(f"{name}{k}" for k in range(words))


def cleaned(spark, texts):
    docs = spark.createDataFrame([(k, text, len(text or ""), "own") for k, text in texts], SCHEMA)
    out = remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "cut_lines"]
    rows = out.collect()
    assert all(r.n_chars == len(r.text or "") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_repeated_blocks_leave_the_later_document(spark):
    a, b, c, d = map(passage, "abcd")
    texts = {1: f"intro\n{a}\n{b}\nnote", 2: f"{c}\n {a}\n{b} \nend", 3: f"{b}\n{c}\n{a}", 4: f"{c}\n{a}\n{b}\nx\n{a}\n{b}\n{d}\n{d}"}
    assert cleaned(spark, texts.items()) == {
        1: texts[1],
        2: f"{c}\nend",
        3: b,  # the other two lines follow each other in document 2
        4: f"x\n{d}\n{d}",  # both copies go; what repeats only here stays
    }


def test_short_shared_lines_stay(spark):
    texts = [(k, f"{passage(f'own{k}x', 60)}\nAll rights reserved.") for k in range(5)]
    assert cleaned(spark, texts) == dict(texts)


def test_moved_blocks_are_found(spark):
    blocks = [passage(f"p{k}x", 55) for k in range(6)]
    order = np.random.default_rng(0).permutation(6)
    assert cleaned(spark, [(1, "\n".join(blocks)), (2, "\n".join(blocks[k] for k in order) + "\nnew")]) == {1: "\n".join(blocks), 2: "new"}


def test_edited_copies_lose_what_repeats(spark):
    """Made-up edits: one word changed within a line, and lines changed between equal ones."""
    a, b, c = (passage(name, 120) for name in "abc")
    short = [passage(f"s{k}x", 20) for k in range(7)]
    edited = [line if k % 2 else f"new{k}" for k, line in enumerate(short)]
    texts = {1: f"{a}\n{b}", 2: a.replace("a60 ", "other ") + f"\n{c}", 3: "\n".join(short), 4: "\n".join(edited)}
    assert cleaned(spark, texts.items()) == {1: texts[1], 2: f"other\n{c}", 3: texts[3], 4: "new0\nnew2\nnew4\nnew6"}


def test_odd_rows(spark):
    long = "\n".join(passage(f"l{k}x", 9) for k in range(5000))
    assert cleaned(spark, [(1, None), (2, ""), (3, long), (4, long), (5, "a\n" * 3000), (6, "a\n" * 3000)]) == {
        1: None, 2: "", 3: long, 4: "", 5: "a\n" * 3000, 6: ""}
    assert cleaned(spark, []) == {}


def test_longest_rising():
    assert [[5, 1, 2, 9, 3, 4][k] for k in longest_rising([5, 1, 2, 9, 3, 4])] == [1, 2, 3, 4]
    assert longest_rising([]) == []


def test_rising_chains():
    assert [[[5, 1, 2, 9, 3, 4][k] for k in chain] for chain in rising_chains([5, 1, 2, 9, 3, 4])] == [[1, 2, 3, 4], [5, 9]]


def test_common_words_around_passages_are_found(spark):
    """Two documents share more than the many others that have most of it."""
    common = passage("c", 49)
    texts = [(k, f"{passage(f'own{k}x', 40)} {common} {passage(f'end{k}x', 40)}") for k in range(30)]
    texts += [(k, f"start{k} a b {common} c stop{k}") for k in (40, 41)]
    assert cleaned(spark, texts) == dict(texts) | {41: "start41 stop41"}


def test_equals_a_comparison_of_all_pairs(spark):
    """Documents of one line each, made up of pieces of a few texts."""
    draw = random.Random(3)
    sources = [passage(f"s{k}x", 300).split() for k in range(4)]
    texts = {}
    for k in range(60):
        words = []
        for j in range(draw.randrange(1, 5)):
            source, start = draw.choice(sources), draw.randrange(250)
            words += [*source[start:start + draw.randrange(20, 90)], f"own{k}x{j}"]
        texts[k] = words
    expected = {}
    for k, words in texts.items():
        earlier = {tuple(texts[j][m:m + 50]) for j in range(k) for m in range(len(texts[j]) - 49)}
        gone = {m + n for m in range(len(words) - 49) if tuple(words[m:m + 50]) in earlier for n in range(50)}
        expected[k] = " ".join(word for m, word in enumerate(words) if m not in gone)
    assert sum(expected[k] != " ".join(words) for k, words in texts.items()) > 20
    assert cleaned(spark, [(k, " ".join(words)) for k, words in texts.items()]) == expected


def test_long_pairs_take_little_time():
    lines = [passage(f"l{k}x", 20) for k in range(8000)]
    rows = [f"row {k % 50} of table {k % 7} has {k % 11}" for k in range(20_000)]
    start = time.process_time()
    assert not common_words(Outline("\n".join(reversed(lines))), Outline("\n".join(lines))).any()
    assert common_words(Outline("\n".join(rows[5:])), Outline("\n".join(rows))).all()
    assert time.process_time() - start < 5
