"""Benchmark questions in documents. All questions are made up."""

from __future__ import annotations

import random

from odd_rows import PROSE, no_documents, odd_documents

from spendcast.llm import decontamination
from spendcast.llm.decontamination import WIDTH, find_contamination

QUESTION = "A farmer called Anna has 12 sheep and sells 5 sheep to her brother Tom for 40 dollars so how much does Anna get for each one?"
ITEMS = [(1, QUESTION), (2, "Too short."), (3, None), (4, ""), (1, QUESTION)]


def found(spark, texts, items=ITEMS):
    documents = odd_documents(spark, [(100 + k, text) for k, text in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in find_contamination(documents, benchmark).collect()}


def test_finds_copies_and_changed_questions_only(spark):
    changed = QUESTION.replace("Anna", "Maria").replace("12", "3.5").replace("40", "90").replace("Tom", "Ben")
    mixed_up = QUESTION.replace("does Anna get", "does Maria get")  # two people where the question has one, all else copied
    rows = found(spark, [
        f"{PROSE} {QUESTION} {PROSE}", changed, mixed_up.replace("called Anna", "called Ben"), QUESTION.upper(), QUESTION.replace(" ", "!! "),
        " ".join(QUESTION.split()[:6]), "Too short.", PROSE * 3, (PROSE + "\n") * 5000 + QUESTION,
    ])
    assert set(rows) == {(100, 1), (101, 1), (102, 1), (103, 1), (104, 1), (108, 1)}
    assert rows[100, 1].matched_words == len(QUESTION.split()) and rows[100, 1].changed_words == 0
    assert rows[100, 1].place == len(PROSE.split())
    assert rows[101, 1].changed_words == 5


def test_one_changed_number_does_not_hide_a_copy(spark):
    question = "A box holds 12 red and 12 blue balls, so how many balls are in the box?"
    rows = found(spark, [question.replace("12 blue", "15 blue")], [(1, question)])
    assert (rows[100, 1].matched_words, rows[100, 1].changed_words) == (len(question.split()), 1)


def test_changed_words_must_correspond_where_the_match_needs_them(spark):
    question = "so Anna has 5 figs and Tom has 3 figs but Anna wants 9 kg"
    rows = found(spark, [
        "so Maria has 4 figs and Ben has 4 figs but Maria wants 7 kg",  # two numbers became one
        "so Maria has 4 figs and Ben has 2 figs but Eva wants 7 kg",  # one person became two
        "so Maria has 4 figs and Maria has 2 figs but Maria wants 7 kg",  # two people became one
    ], [(1, question)])
    assert set(rows) == {(100, 1)}


def test_finds_other_names_at_the_start_of_sentences(spark):
    question = "Tom has some red apples. Ana gives Tom five green pears. Tom eats two of them."
    changed = question.replace("Tom", "Ben").replace("Ana", "Eva")
    rows = found(spark, [changed, changed.replace("Ben eats", "Kim eats").replace("red", "big").replace("green", "old")], [(1, question)])
    assert set(rows) == {(100, 1)} and rows[100, 1].changed_words == 4


def test_finds_questions_dense_in_numbers(spark):
    question = "Sort 14, 3, 27, 9, 51, 6, 18 and 2 from smallest to largest number"
    listed = "Add up 1 kg, 2 kg, 3 kg, 4 kg, 5 kg, 6 kg, 7 kg, 8 kg"
    rows = found(spark, [
        "Sort 8, 33, 7, 19, 5, 66, 28 and 4 from smallest to largest number", listed.replace(" kg", "5 kg"),
        " ".join(str(k) for k in range(100, 200)), " ".join(f"{k} kg" for k in range(100, 200)),
    ], [(1, question), (2, listed)])
    assert set(rows) == {(100, 1), (101, 2)} and rows[100, 1].matched_words == len(question.split())


def test_counts_the_longest_match_of_two(spark):
    half = " ".join(QUESTION.split()[:14])
    rows = found(spark, [f"{half}. {PROSE} {QUESTION}"])
    assert rows[100, 1].matched_words == len(QUESTION.split())


def test_short_questions_count_when_repeated_whole(spark):
    items = [
        (1, "Who wrote the famous tragedy about the prince of Denmark?"), (2, "How far is the moon?"),
        (3, "If Tom has 3 apples and eats 2, how many remain?"), (4, "What is 12 times 12?"),
    ]
    rows = found(spark, [
        f"{PROSE} who wrote the famous tragedy about the prince of Denmark {PROSE}", "Who wrote the famous tragedy about the prince?",
        f"{PROSE} How far is the moon? Far.", "How far is the sun?", "If Ana Maria has 7 apples and eats 4, how many remain?",
        "what is 12 times 12", "What is 13 times 13?", "how far is the", PROSE * 5,
    ], items)
    assert set(rows) == {(100, 1), (102, 2), (104, 3), (105, 4)}
    assert (rows[100, 1].matched_words, rows[100, 1].place) == (10, len(PROSE.split()))


def test_names_and_quantities_may_have_other_numbers_of_words(spark):
    question = "so when Ana buys 5 apples and 7 pears for Élise on some day how much does she pay"
    assert set(found(spark, [
        question.replace("Ana", "Mary Ann").replace("7", "9"), question.replace("5", "5 kg").replace("7", "8"),
        question.replace("Élise", "Jean Paul Marat").replace("5", "6"), question.replace("apples", "plums").replace("pears", "figs").replace("day", "night"),
    ], [(1, question)])) == {(100, 1), (101, 1), (102, 1)}


def test_work_on_tables_of_numbers_grows_with_their_length(spark):
    item = "Find the mean of " + ", ".join(str(7 * k % 90) for k in range(40))
    numbers = spark.createDataFrame([(1, " ".join(str(k * k % 977) for k in range(200_000)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.template_windows(numbers.withColumnRenamed("doc_id", "id")).count() == 0
    assert find_contamination(numbers, benchmark).count() == 0


def test_copied_passages_equal_those_of_a_plain_comparison(spark):
    draw = random.Random(11)
    text = lambda n: [draw.choice("ab cd ef gh ij kl".split()) + str.lower(draw.choice("XYZ")) for _ in range(n)]
    items = [text(draw.randrange(4, 40)) for _ in range(12)]
    texts = []
    for _ in range(60):
        item = draw.choice(items)
        first = draw.randrange(len(item))
        part = item[first : first + draw.randrange(1, 40)] if draw.random() < 0.7 else list(item)
        if draw.random() < 0.3:
            part[len(part) // 2] = "other"
        texts.append(text(5) + part + text(5))

    def copied(item, words):
        width = min(WIDTH, len(item))
        places = {}
        for at in range(len(words) - width + 1):
            for place in range(len(item) - width + 1):
                if words[at : at + width] == item[place : place + width]:
                    places.setdefault(at - place, set()).update(range(place, place + width))
        return max((len(x) for x in places.values() if len(x) >= 13 or len(x) == len(item)), default=0)

    rows = found(spark, [" ".join(words) for words in texts], [(k, " ".join(item)) for k, item in enumerate(items)])
    expected = {(100 + d, k): n for d, words in enumerate(texts) for k, item in enumerate(items) if (n := copied(item, words))}
    assert {key: row.matched_words for key, row in rows.items()} == expected and len(expected) > 20


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(no_documents(spark), benchmark).count() == 0
    assert find_contamination(odd_documents(spark), benchmark.limit(0)).count() == 0
