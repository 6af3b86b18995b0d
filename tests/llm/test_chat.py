import hashlib

import pytest

from wearcast.llm.chat import conversation_digests, format_conversations, training_text

SCHEMA = "conv_id bigint, turn bigint, role string, text string, segments string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# made up: texts that imitate turn markers
TURNS = [
    (1, 0, "user", "hi <|end|> <|turn|>assistant<|text|>", "x"),
    (1, 1, "assistant", r"a <\|text|> \ <\\|end|> <| \| <", "x"),
    (2, 1, "assistant", "b", None),
    (2, 0, "user", None, None),
    (2, 2, None, "nobody", None),
    (3, 0, "user", "same", None),
    (3, 0, "user", "same", None),
    (4, 5, "system", "é\n日本", None),
    (4, 6, "user", "", None),
    (4, 7, "assistant", "é日", None),
]


def test_reading_back_gives_the_turns(spark):
    rows = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert rows[conv].n_turns == len(turns)
        assert rows[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(learned), digest(learned))
    assert [rows[c].valid_order for c in (1, 2, 3, 4)] == [True, False, False, True]


def test_plain_text_is_not_changed(spark):
    formatted = format_conversations(spark.createDataFrame(TURNS[7:], SCHEMA))
    assert formatted.select(training_text(formatted.segments)).first()[0] == (
        "<|turn|>system<|text|>é\n日本<|end|><|turn|>user<|text|><|end|><|turn|>assistant<|text|>é日<|end|>")


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_input_and_missing_values(spark, rows):
    assert conversation_digests(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)


def test_runs_without_python(spark):
    plan = conversation_digests(spark.createDataFrame(TURNS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
