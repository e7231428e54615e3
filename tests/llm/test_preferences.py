from cardiolens.llm.preferences import conversations, format_preferences

PAIRS = "id long, chosen array<struct<role: string, text: string>>, rejected array<struct<role: string, text: string>>, prompt int"

# Made-up chat turns.
ASK, GOOD, BAD, MORE = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No."), ("user", "And?")


def formatted(spark, *pairs):
    rows = [(i, *pair, 7) for i, pair in enumerate(pairs)]
    return format_preferences(spark.createDataFrame(rows, PAIRS)).orderBy("id").collect()


def words(pieces):
    return [(p.text, p.in_loss) for p in pieces]


def test_common_start_becomes_the_prompt(spark):
    row, = formatted(spark, ([ASK, GOOD, MORE, GOOD], [ASK, GOOD, MORE, BAD, MORE]))
    assert row.prompt == "<|user|>\nWhy?<|end|>\n<|assistant|>\nBecause.<|end|>\n<|user|>\nAnd?<|end|>\n" and row.prompt_turns == 3
    assert words(row.chosen) == [("<|assistant|>\n", False), ("Because.<|end|>\n", True)]
    assert words(row.rejected) == [("<|assistant|>\n", False), ("No.<|end|>\n", True), ("<|user|>\n", False), ("And?<|end|>\n", False)]


def test_equal_empty_null_and_shorter_conversations(spark):
    equal, none, longer, odd = formatted(spark, ([ASK, GOOD], [ASK, GOOD]), (None, []), ([ASK], [ASK, BAD]),
                                         ([(None, None), ("user", "a" * 50_000)], [(None, None)]))
    assert (equal.prompt_turns, equal.chosen, equal.rejected) == (2, [], [])
    assert (none.prompt, none.prompt_turns, none.chosen, none.rejected) == ("", 0, [], [])
    assert longer.chosen == [] and len(longer.rejected) == 2
    assert odd.prompt == "<||>\n<|end|>\n" and len(odd.chosen[1].text) == 50_000 + len("<|end|>\n")


def test_turn_rows_become_conversations(spark):
    rows = [(1, 1, *GOOD), (1, 0, *ASK), (1, 0, *ASK), (2, 0, None, None)]
    found = conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {1: [ASK, GOOD], 2: [(None, None)]}


def test_no_python_in_the_plan(spark):
    plan = format_preferences(spark.createDataFrame([], PAIRS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
