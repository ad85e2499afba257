"""Quotation linking on exchanges of messages invented for the tests."""

import random

from fieldflow.llm import quotations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def linked(spark, texts):
    frame = spark.createDataFrame([(1, k, "a", text) for k, text in enumerate(texts)], SCHEMA)
    return {r.turn: r for r in quotations.link_quotations(frame).collect()}


def test_quotations_wrapped_anew_are_linked(spark):
    found = linked(spark, [
        "The river rose by two feet last night. Nobody in the lower town had expected it so early",
        "Something else.\nIn two lines",
        "> The river rose by two\n> feet last night. Nobody in the\n> lower town had expected it\n> so early\nWe had.",
        "> Nobody in the lower\n> town had expected it so early\n>\n> never said\nTrue.",
        "> Something else. In\n> two lines\nWhat?"])
    assert {k: (r.reply_to, r.n_quoted, r.n_linked, r.text) for k, r in found.items() if k > 1} == {
        2: (0, 4, 4, "We had."), 3: (0, 3, 2, "True."), 4: (1, 2, 2, "What?")}


def test_branches_are_not_mixed(spark):
    found = linked(spark, ["zero", "> zero\none", "> zero\ntwo", "> one\nthree", "apart"])
    order = sorted(found, key=lambda k: (found[k].thread, found[k].place))
    assert order == [0, 1, 3, 2, 4]
    assert [(found[k].thread, found[k].place) for k in order] == [(0, 0), (0, 1), (0, 2), (0, 3), (4, 0)]


def test_reading_order_of_random_threads(spark):
    draw = random.Random(3)
    parents = {(c, t): draw.choice([None, *range(t)]) if c else (t - 1 if t else None)
               for c in range(6) for t in range(40)}
    expected = {}

    def visit(c, t, thread):
        expected[c, t] = thread, sum(1 for (d, _), (other, _) in expected.items() if (d, other) == (c, thread))
        for s in range(t + 1, 40):
            if parents[c, s] == t:
                visit(c, s, thread)

    for (c, t), parent in parents.items():
        if parent is None:
            visit(c, t, t)
    frame = spark.createDataFrame([(c, t, p) for (c, t), p in parents.items()], "c bigint, t bigint, reply_to bigint")
    assert {(r.c, r.t): (r.thread, r.place) for r in quotations.reading_order(frame).collect()} == expected
